"""vitrine: customer identity resolution and retail data marts on Apache Spark.

The library turns customer records from several source systems into an
analytics-ready mart: it resolves records to stable user ids, fills gaps from
related records, keeps one cleaned profile per customer, repairs emails and
phone numbers, merges near-duplicate brand names, and re-keys, enriches and
bands purchases, sign-ups, interests and Wi-Fi visits before publishing them.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
builder, so pipelines are plain ``DataFrame.transform`` chains that Catalyst
optimises end to end.
"""

__version__ = "0.1.0"
