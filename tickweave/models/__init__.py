"""Models fitted on the trade archive and on the stored series."""
