"""Explicit schemas for the shop's tables. Schema inference is never used."""

EVENTS = "event_time timestamp, product_id bigint, email string, action string"
MESSAGES = "msg_offset bigint, broker_time timestamp, value binary"
# Offsets are unique only within a partition. The partition is null for a folder-backed topic.
RAW_RECORDS = f"{MESSAGES}, msg_partition int"
TRACK_REQUESTS = "received_at timestamp, product_id bigint, email string, action string"
PRODUCTS = "product_id bigint, name string, description string, price decimal(10,2), image_url string"
SHOP_USERS = "email string, password_hash string"
PRODUCT_FEED = (
    "line_id bigint, product_id bigint, name string, description string, price string, "
    "image_url string"
)
USER_FEED = "line_id bigint, email string, password_hash string"
LOGIN_ATTEMPTS = "attempt_id bigint, attempted_at timestamp, email string"
PRIVACY_REQUESTS = (
    "request_id bigint, requested_at timestamp, email string, kind string"
)

COUNTS = "product_id bigint, event_count bigint"
RANKED_COUNTS = f"rank int, {COUNTS}"

# Maximum length, in characters, of each text column in the shop's database.
MAX_COLUMN_LENGTHS = {
    "name": 30,
    "description": 5000,
    "image_url": 255,
    "email": 100,
    "password_hash": 255,
}
