"""Column expressions independent of the session time zone, ANSI mode and case sensitivity."""
