"""Default names and durations for the streaming jobs. Each can be overridden by an argument."""

TOPIC = "trades-raw"
MEASUREMENT = "trades_summary"

WINDOW_SECONDS = 10
DELAY_SECONDS = 15
TRIGGER_SECONDS = 15

WINDOW = f"{WINDOW_SECONDS} seconds"
DELAY = f"{DELAY_SECONDS} seconds"
TRIGGER = f"{TRIGGER_SECONDS} seconds"
