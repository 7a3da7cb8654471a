"""Declared schemas.

Two families of schemas live here:

* the typed tables the analytics run on (``purchase_orders``,
  ``payment_attempts``), with English column names;
* the landing-file schemas, with the field names the upstream systems write
  (Portuguese), and the mapping between the two.
"""

from pyspark.sql import types as T

FRAUD_CHECK_TYPE = T.StructType(
    [
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("score", T.DoubleType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("state", T.StringType()),
        T.StructField("customer_id", T.LongType()),
    ]
)

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("approved", T.BooleanType()),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("fraud_check", FRAUD_CHECK_TYPE),
    ]
)

ORDER_COLUMNS = [f.name for f in ORDERS_SCHEMA.fields]
PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

# Landing CSV header: order id, product, unit price, quantity, creation time,
# state, customer id -- in this positional order.
ORDER_FILE_FIELDS = [
    "id_pedido",
    "produto",
    "valor_unitario",
    "quantidade",
    "data_criacao",
    "uf",
    "id_cliente",
]
ORDER_FILE_HEADER = ";".join(ORDER_FILE_FIELDS)

# Landing JSON fields of a payment message and of its fraud assessment.
PAYMENT_FILE_FIELDS = [
    "id_pedido",
    "forma_pagamento",
    "valor_pagamento",
    "status",
    "data_processamento",
    "avaliacao_fraude",
]
FRAUD_FILE_FIELDS = ["fraude", "score"]

PAYMENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("id_pedido", T.StringType()),
        T.StructField("forma_pagamento", T.StringType()),
        T.StructField("valor_pagamento", T.DoubleType()),
        T.StructField("status", T.BooleanType()),
        T.StructField("data_processamento", T.TimestampNTZType()),
        T.StructField(
            "avaliacao_fraude",
            T.StructType(
                [
                    T.StructField("fraude", T.BooleanType()),
                    T.StructField("score", T.DoubleType()),
                ]
            ),
        ),
    ]
)

REPORT_COLUMNS = ["order_id", "state", "payment_method", "amount", "created_at"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# Documented payment methods, as the payment systems should send them.
DOCUMENTED_METHODS = ["PIX", "CARTAO_CREDITO", "BOLETO"]
