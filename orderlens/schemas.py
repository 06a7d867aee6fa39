"""Fixed schemas and domain constants for orders and payment attempts."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FRAUD_ASSESSMENT = StructType(
    [
        StructField("fraude", BooleanType(), True),
        StructField("score", DoubleType(), True),
    ]
)

# One payment attempt for an order.
PAYMENTS = StructType(
    [
        StructField("id_pedido", StringType(), True),
        StructField("forma_pagamento", StringType(), True),
        StructField("valor_pagamento", DoubleType(), True),
        StructField("status", BooleanType(), True),
        StructField("data_processamento", TimestampType(), True),
        StructField("avaliacao_fraude", FRAUD_ASSESSMENT, True),
    ]
)

# One order of one product. CSV files bind these columns by position.
ORDERS = StructType(
    [
        StructField("id_pedido", StringType(), True),
        StructField("produto", StringType(), True),
        StructField("valor_unitario", DoubleType(), True),
        StructField("quantidade", LongType(), True),
        StructField("data_criacao", TimestampType(), True),
        StructField("uf", StringType(), True),
        StructField("id_cliente", LongType(), True),
    ]
)

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]
ORDER_COLUMNS = [f.name for f in ORDERS.fields]

# The header an order CSV file must carry, compared after trimming and lower-casing.
EXPECTED_ORDERS_HEADER = ";".join(ORDER_COLUMNS)

# The 27 two-letter codes of the Brazilian federative units.
VALID_STATES = (
    "AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO"
).split()

# Payment methods the business recognises, spelled as the payment systems send them.
PAYMENT_METHODS = ("pix", "cartao_credito", "boleto", "cartao_debito", "carteira_digital")

# Report columns: the order's spelling of the report fields is upper case.
REPORT_COLUMNS = ["id_pedido", "UF", "forma_pagamento", "VALOR_UNITARIO", "DATA_CRIACAO"]

REPORT_SCHEMA = StructType(
    [
        StructField("id_pedido", StringType(), True),
        StructField("UF", StringType(), True),
        StructField("forma_pagamento", StringType(), True),
        StructField("VALOR_UNITARIO", DoubleType(), True),
        StructField("DATA_CRIACAO", TimestampType(), True),
    ]
)
