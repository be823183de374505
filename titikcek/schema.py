"""Column lists, labels and patterns shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 33 register columns, in register order. Every one is a nullable string.
REGISTER_COLUMNS: list[str] = [
    "idsbr", "nama_usaha", "alamat_usaha", "kode_wilayah", "kdprov", "kdkab", "kdkec",
    "kddesa", "nmprov", "nmkab", "nmkec", "nmdesa", "perusahaan_id", "status_perusahaan",
    "skor_kalo", "kegiatan_usaha", "rank_nama", "rank_alamat", "history_ref_profiling_id",
    "skala_usaha", "sumber_data", "latitude", "longitude", "latlong_status", "gcid",
    "gcs_result", "allow_cancel", "allow_edit", "allow_flagging", "latitude_gc",
    "longitude_gc", "latlong_status_gc", "gc_username",
]

REGISTER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REGISTER_COLUMNS])

FLAG_COLUMN = "vflag_006"
FLAGGED_COLUMNS: list[str] = REGISTER_COLUMNS + [FLAG_COLUMN]

# The three values of the location flag.
LABEL_OK = "sesuai"
LABEL_OUTSIDE = "🙅: kode wilayah gc berada diluar kab/kot & tidak sesuai dengan koordinat di peta wilkerstat"
LABEL_INVALID = "🙅: latlong_status_gc invalid"

# Survey outcome and coordinate status that make a record subject to the check.
CHECK_RESULT = "1"
CHECK_STATUS = "valid"

# Dashboard selector value meaning "no filter".
ALL = "Semua"
# Dashboard group name for a missing district name.
UNKNOWN_DISTRICT = "Tidak Diketahui"
# Converter fallback when a district has no name.
UNKNOWN_NAME = "UNKNOWN"
# Province code used in the anomaly file names.
PROVINCE_CODE = "18"

EARTH_RADIUS_M = 6_371_000.0

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("gcid", T.StringType()),
    T.StructField("idsbr", T.StringType()),
    T.StructField("gc_username", T.StringType()),
    T.StructField("gcs_result", T.StringType()),
    T.StructField("latitude_gc", T.StringType()),
    T.StructField("longitude_gc", T.StringType()),
    T.StructField("latlong_status_gc", T.StringType()),
    T.StructField("accuracy_m", T.DoubleType()),
    T.StructField("device", T.StructType([
        T.StructField("os", T.StringType()),
        T.StructField("app_version", T.StringType()),
    ])),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

DUMP_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("dumped_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BOUNDARY_SCHEMA = T.StructType([
    T.StructField("idsls", T.StringType()),
    T.StructField("nmprov", T.StringType()),
    T.StructField("nmkab", T.StringType()),
    T.StructField("nmkec", T.StringType()),
    T.StructField("nmdesa", T.StringType()),
    T.StructField("geometry", T.StringType()),
])
