"""Explicit schemas for job inputs and outputs. Schema inference is never used."""

# The nine fields of a review. All are nullable, and review_id is not unique.
REVIEW_FIELDS = {
    "review_id": "string",
    "user_id": "string",
    "business_id": "string",
    "stars": "double",
    "useful": "int",
    "funny": "int",
    "cool": "int",
    "text": "string",
    "date": "string",
}
REVIEW_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REVIEW_FIELDS.items()
)

# One raw line of a JSON-lines dump.
LINE_SCHEMA = "line_no bigint, value string"

# One stream record. Recorded streams also store the number of the micro-batch that delivered it.
RECORD_SCHEMA = (
    "sequence_no bigint, arrived_at timestamp, partition_key string, data binary"
)
RECORDING_SCHEMA = f"{RECORD_SCHEMA}, batch_no int"

# One key-value item in the result store, and one entry in the store's write log.
ITEM_SCHEMA = "analysis_type string, key string, value string"
PUT_SCHEMA = f"put_no bigint, {ITEM_SCHEMA}"

# One raw line of a CSV export.
EXPORT_LINE_SCHEMA = "line_id bigint, file_name string, file_line int, value string"

LEXICON_SCHEMA = "token string, valence double"
MODIFIER_SCHEMA = "word string, effect string"
STOP_WORD_SCHEMA = "word string"
