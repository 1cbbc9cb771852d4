"""Column names, types and constants shared by every job."""

from pyspark.sql import types as T

TRIP = "bookingID"
ORDER = "second"

# The fixed raw reading layout, in file order: trip id then ten double measures.
READING_COLUMNS = [
    "bookingID", "accuracy", "bearing", "accx", "accy", "accz",
    "gyrox", "gyroy", "gyroz", "second", "speed",
]
READING_SCHEMA = T.StructType(
    [T.StructField("bookingID", T.StringType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in READING_COLUMNS[1:]]
)
# Arrival bookkeeping carried by the delivered tables beside the eleven columns.
TIME_COLUMNS = ["event_ts", "recv_ts"]

ACC_AXES = ["accx", "accy", "accz"]
GYRO_AXES = ["gyrox", "gyroy", "gyroz"]
# Measures averaged per trip second (everything except the id and the clock).
SERIES_MEASURES = ["accuracy", "bearing"] + ACC_AXES + GYRO_AXES + ["speed"]
NORMS = ["acc3d", "gyro3d", "acc3dgyro3d"]

# Plausible GPS speed range in m/s: lost signal reads -1, 83.34 m/s is 300 km/h.
SPEED_LOW = 0.0
SPEED_HIGH = 83.34

# Label feed layout as received: one row per CSV line with its origin.
LABEL_SCHEMA = T.StructType([
    T.StructField("bookingID", T.StringType(), True),
    T.StructField("label", T.IntegerType(), True),
    T.StructField("src_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
])

# Signals whose longest stretch of increases is measured, in feature-file order.
RUN_SIGNALS = [
    "speed", "accx", "accy", "accz", "gyrox", "gyroy", "gyroz",
    "acc3d", "gyro3d", "acc3dgyro3d",
]
RUN_FEATURES = [f"{s}_max_inc_num" for s in RUN_SIGNALS]

# The 32 per-trip profile columns of the feature file, in the file's column order.
PROFILE_FEATURES = [
    "travel_sec", "speed_sub_t5_max", "speed_sub_t5_std", "speed_avg",
    "speed_med", "speed_max", "disp_sub_t5_90perc", "accx_sub_t5_cnt70perc",
    "speed_80perc", "speed_90perc", "speed_sub_t5_90perc", "disp_sub_t5_avg",
    "accy_sub_t5_cnt70perc", "speed_std", "accz_sub_t5_cnt70perc",
    "speed_sub_t5_cnt70perc", "disp_sub_t5_max", "speed_sub_t5_med",
    "gyroy_med", "gyroz_med", "accx_max", "gyrox_sub_t5_cnt70perc",
    "speed_sub_t5_avg", "disp_sub_t5_80perc", "disp_sub_t5_std", "accz_std",
    "gyrox_med", "accz_max", "accy_max", "accx_sub_t5_med",
    "speed_sub_t5_80perc", "gyroy_sub_t5_cnt70perc",
]
# The feature file: trip id, 32 profile columns, 10 run lengths (43 columns).
FEATURE_COLUMNS = [TRIP] + PROFILE_FEATURES + RUN_FEATURES
MODEL_FEATURES = PROFILE_FEATURES + RUN_FEATURES
