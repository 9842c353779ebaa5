"""Column names and constants of the telemetry data model."""

# The nine model features, in the order the network consumes them.
FEATURES = (
    "log_distance",
    "W_brick",
    "W_wood",
    "co2",
    "humidity",
    "pm25",
    "pressure",
    "temperature",
    "snr",
)
TARGET = "exp_pl"
DEVICE = "dev_id"

# The raw text measurement columns of an upload.
TEXT_MEASUREMENTS = ("co2", "humidity", "pm25", "pressure", "temperature", "snr", "exp_pl")

# The five on-board sensors that identify a corrupt reading.
FAULT_FIELDS = ("co2", "humidity", "temperature", "pressure", "pm25")

# Known corrupt sensor tuples (co2, humidity, temperature, raw pressure, pm25):
# readings equal to one of these in every field are sensor faults.
FAULT_SIGNATURES = (
    (21547.0, 156.65, 174.90, 3.21, 33.93),
    (16724.0, 210.53, 110.76, 317.45, 125.57),
    (0.0, 0.0, 0.0, 508.90, 0.0),
)

# Plausible path loss, in dB, both ends included.
TARGET_MIN = 50.0
TARGET_MAX = 200.0

# Raw pressure arrives as hPa / 3.125 on some uploads; a whole-column mean
# below the threshold means the column needs the factor.
PRESSURE_THRESHOLD = 500.0
PRESSURE_FACTOR = 3.125

# Network shape: 9 inputs, 8 ReLU hidden units, 1 linear output.
N_IN = 9
N_HIDDEN = 8
N_WEIGHTS = N_IN * N_HIDDEN + N_HIDDEN + N_HIDDEN + 1  # 89

# Link-state classes and the delivery-ratio thresholds that separate them.
GOOD, DEGRADED, POOR = 0, 1, 2
GOOD_RATIO = 0.9
DEGRADED_RATIO = 0.7

# A federated reporting period: 7.1 days in seconds.
PERIOD_SECONDS = 613_440
