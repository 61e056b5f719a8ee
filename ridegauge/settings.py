"""Business defaults shared by several jobs. Each one can be overridden per call."""

from datetime import date, timedelta

# A zone-hour is flagged as a shortage when requests per available driver exceed the ratio,
# or when its gap exceeds the z-score threshold relative to the zone's baseline.
SHORTAGE_RATIO = 1.5
SHORTAGE_ZSCORE = 1.5

# Multipliers above this count as surge pricing.
SURGE_THRESHOLD = 1.2

# Hourly precipitation above this many millimetres counts as heavy rain.
HEAVY_RAIN_MM = 5.0

# Maximum age of a weather reading used to forward-fill missing readings.
WEATHER_MAX_AGE = timedelta(minutes=180)

# Z-score above which a pickup hotspot is significant (two-sided, 5% level).
HOTSPOT_ZSCORE = 1.96

# Hex grid resolution; cells have an edge length of about 460 metres.
HEX_RESOLUTION = 8

# Square grid resolution; cells measure about 870 metres from north to south.
SQUARES_PER_DEGREE = 128

FORECAST_HORIZON = 24
BACKTEST_FOLDS = 5
SEED = 42

# Country code for the holiday calendar, and the fixed dates used by the daily holiday report.
HOLIDAY_COUNTRY = "IN"
REPORT_HOLIDAYS = (
    date(2024, 1, 1),
    date(2024, 1, 26),
    date(2024, 8, 15),
    date(2024, 10, 2),
    date(2024, 10, 24),
    date(2024, 12, 25),
)

# Lookback windows for the two zone rankings.
TOP_DEMAND_WINDOW = timedelta(days=30)
TOP_PICKUP_WINDOW = timedelta(days=7)
