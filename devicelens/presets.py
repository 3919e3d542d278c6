"""The device-traffic preset: column names, thresholds and seeds of the capture jobs.

Operators take all of these as parameters; the values below are what the capture
jobs use by default.
"""

# Column holding the device name (the label source) and the packet key.
DEVICE_COLUMN = "device_mac"
PACKET_ID = "packet_id"

# Flag columns coerced to 0/1 integers, and the TLS version rendered as a number
# string with -2.0 standing for junk or missing.
FLAG_COLUMNS = ("l4_tcp", "l4_udp")
VERSION_COLUMN = "handshake_version"
VERSION_SENTINEL = -2.0
TCP_WINDOW_COLUMN = "tcp_window_size"

# Numeric features that capture exports store as text.
TEXT_NUMERIC_COLUMNS = ("ttl", "jitter", "dns_interval", "ntp_interval", "payload_entropy", "tcp_window_size")

# Curation thresholds.
MIN_RECORDS = 1000
MIN_SAMPLES = 1000
MAX_SAMPLES = 10000

# Preparation thresholds.
MIN_CLASS_SUPPORT = 400
TOP_CATEGORIES = 30
OTHER_CATEGORY = "OTHER_CAT"
MISSING_TOKEN = "nan"
MASKED_MISSING_TOKEN = "MissingValue"
N_BINS = 64
# Distinct values of a feature that one task ranks or searches at a time.
LOCAL_FIT_ROWS = 200_000
# Pairs of value and class of a feature whose bins one task fits, at about 100 bytes each.
LOCAL_BIN_ROWS = 4_000_000

SEED = 42

# Split proportions: exact per-class 70/15/15 for the preparation; independent
# 65/15/20 draws for the masked preparation.
STRATIFIED_TRAIN_PERCENT = 70
RANDOM_SPLIT_PROBABILITIES = (("train", 0.65), ("val", 0.15), ("test", 0.20))

# Device-count bands of the distribution report: (label, lower bound), left-closed.
COUNT_BANDS = (
    ("<100", 0),
    ("100-1K", 100),
    ("1K-10K", 1000),
    ("10K-50K", 10000),
    ("50K-100K", 50000),
    (">100K", 100000),
)

# Substrings that mark a column as a candidate device column.
ENTITY_COLUMN_HINTS = ("device", "mac", "label", "name")
MANIFEST_COLUMN_HINTS = ("device", "mac", "label")

# Nearest-neighbour defaults.
KNN_K = 5
KNN_TEMPERATURE = 1.0
NORM_FLOOR = 1e-12
SCORE_DECIMALS = 6

# Fourier feature frequencies.
FOURIER_FREQUENCIES = (0.5, 1.0, 2.0)
