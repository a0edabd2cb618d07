"""Domain constants for the gold-price warehouse: placeholders, units, thresholds and dates."""

from datetime import date, datetime, timedelta

# Placeholders for missing values, compared after lowercasing and trimming.
PLACEHOLDERS = ("", "unknown", "nan", "none")
PURITY_PLACEHOLDERS = (*PLACEHOLDERS, "unk")
CATEGORY_PLACEHOLDERS = (*PLACEHOLDERS, "other")

# Fallbacks for when a value cannot be imputed from a similar product.
DEFAULT_PURITY = "99.99%"
DEFAULT_CATEGORY = "Gold bar"

# Vietnamese for "gold"; removed from brand names.
BRAND_STOPWORD = "VÀNG "

# The standard unit, and the factors that convert prices from other known units to it.
STANDARD_UNIT = "VND/Lượng"
UNIT_FACTORS = {
    "VND/luong": 1.0,
    "VND/chi": 10.0,
    "VND/chỉ": 10.0,
    "VND/gram": 37.5,
    "VND/Gr": 37.5,
    "triệu/lượng": 1_000_000.0,
}

# Minimum TF-IDF cosine similarity or token-set score (inclusive) for two names to match.
CITY_COSINE_THRESHOLD = 0.80
PRODUCT_COSINE_THRESHOLD = 0.75
TOKEN_SET_THRESHOLD = 90

# Used when the warehouse has no match rules table: aliases of major cities, and pairs that must not match.
DEFAULT_MATCH_RULES = (
    ("ho chi minh", "tphcm", "force"),
    ("ho chi minh", "tp hcm", "force"),
    ("da nang", "danang", "force"),
    ("ha noi", "thu do", "force"),
    ("ha noi", "hn", "force"),
    ("sai gon", "ho chi minh", "block"),
    ("sai gon", "tphcm", "block"),
    ("sai gon", "tp hcm", "block"),
)

# Prices more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

# The starting point for a job with no watermark, and how far before their watermark batch jobs re-read.
INITIAL_WATERMARK = datetime(2000, 1, 1)
LOOKBACK = timedelta(days=1)

# Job names under which the daily job and the fact stream store their watermarks.
DAILY_JOB = "daily"
STREAM_JOB = "stream"

# Default date range for crawling vendor feeds.
CRAWL_START = date(2022, 10, 1)
CRAWL_END = date(2023, 1, 8)
