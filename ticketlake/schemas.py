"""Schemas and fixed vocabularies of the receipt data model."""

from pyspark.sql import types as T

# The 14 item categories, exactly as they must be written (case and accents count).
CATEGORIES = [
    "Comida", "Bebida", "Lácteos", "Carne", "Pescado", "Fruta", "Verdura",
    "Panadería", "Congelados", "Limpieza", "Higiene", "Mascotas", "Bebé", "Otros",
]
FALLBACK_CATEGORY = "Otros"

# Topic that carries one JSON receipt per message.
RECEIPT_TOPIC = "tickets_ocr"

ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("total_price", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("original_price", T.StringType()),
    T.StructField("category", T.StringType()),
])

TAX = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.StringType()),
])

ITEMS = T.ArrayType(ITEM)
TAXES = T.ArrayType(TAX)

# A receipt message as the extraction model is asked to write it.  Every leaf is
# read as text: numbers keep the text of their double, so nothing is lost
# before the amounts are parsed on purpose.
RECEIPT = T.StructType([
    T.StructField("supermarket", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("items", ITEMS),
    T.StructField("subtotal", T.StringType()),
    T.StructField("taxes", TAXES),
    T.StructField("total", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("currency", T.StringType()),
])
RECEIPT_FIELDS = [f.name for f in RECEIPT.fields]

# Kafka-source shape of the receipt topic.
MESSAGE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
POSITION = ["topic", "partition", "offset"]
# Column metadata on ``offset`` saying every position occurs once (a topic read
# through its offsets), so de-duplication by position can be skipped.
UNIQUE_POSITIONS = "unique_positions"

# Typed receipt table, one row per message.
SILVER = T.StructType(
    [T.StructField("topic", T.StringType()),
     T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType()),
     T.StructField("ticket_id", T.StringType())]
    + [T.StructField(f.name, T.DoubleType() if f.name in ("subtotal", "total") else f.dataType)
       for f in RECEIPT.fields]
    + [T.StructField("is_corrupt", T.BooleanType())]
)

# The same table in files by month of the printed date.
SILVER_BY_MONTH = T.StructType([*SILVER.fields, T.StructField("month", T.StringType())])

# Receipt table in the text layout: items and taxes as JSON text.
SILVER_TEXT = T.StructType(
    [T.StructField("topic", T.StringType()),
     T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType())]
    + [T.StructField(f.name, T.DoubleType() if f.name in ("subtotal", "total")
                     else T.StringType()) for f in RECEIPT.fields]
)

# Older receipt table: no position, no id, items and taxes as JSON text.
LEGACY = T.StructType(
    [T.StructField(f.name, T.DoubleType() if f.name in ("subtotal", "total")
                   else T.StringType()) for f in RECEIPT.fields]
)

# Spend summary by supermarket and category.
GOLD = T.StructType([
    T.StructField("supermarket", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("total_spent", T.DoubleType()),
    T.StructField("num_items", T.LongType()),
])

# binaryFile listing of an upload folder.
IMAGE_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

IMAGE_ARCHIVE = T.StructType([
    T.StructField("blob_id", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

# The topic as newer uploads write it: each message names its extraction request.
UPLOAD_MESSAGE = T.StructType([*MESSAGE.fields, T.StructField("request_id", T.LongType())])

EXTRACTION_REPLY = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])

CATEGORY_REPLY = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])

CATEGORY_KEYWORD = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])
