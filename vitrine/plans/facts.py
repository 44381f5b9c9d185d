"""Fact and dimension tables re-keyed through the identity registry.

Facts are always joined to the registry, never to the customer dimension, so
a fact may carry a userid whose profile was filtered out of the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import presets
from vitrine.functions.dates import timestamp_literal
from vitrine.functions.bands import value_band, value_band_order
from vitrine.functions.identity import namespace_id
from vitrine.operators.contracts import enrich_contracts
from vitrine.operators.rekey import rekey, spread_rekey
from vitrine.operators.survivors import keep_first

FACT_COLUMNS = ["transacaoid", "userid", "loja", "data", "origem", "valor", "faixa_valor",
                "ordem_faixa_valor", "empreendimento", "contrato", "campanhaid", "rede",
                "categoria", "ramo"]
# Survivor of a repeated transaction id: earliest purchase time, then the
# smallest remaining output columns in column order (bands follow valor).
FACT_ORDER = [("data", True), ("userid", True), ("loja", True), ("origem", True), ("valor", True),
              ("empreendimento", True), ("contrato", True), ("campanhaid", True), ("rede", True),
              ("categoria", True), ("ramo", True)]
RAW_PURCHASE_ORDER = [("data", True), ("id", True), ("loja", True), ("origem", True),
                      ("empreendimento", True), ("contrato", True), ("campanhaid", True),
                      ("valor", True), ("carregado_em", True)]
WIFI_SESSION_COLUMNS = ["userid", "empreendimento", "started", "closed"]
WIFI_BEHAVIOR_COLUMNS = ["userid", "empreendimento", "dia_favorito", "ultima_visita", "visitas",
                         "visitas_l30", "visitas_l365", "tempo_medio_conexao_minutos",
                         "cliente_lojista"]


def purchases_since(transacoes: DataFrame, since=presets.PURCHASES_SINCE) -> DataFrame:
    """Purchases at or after ``since``; a plain comparison the Parquet scan evaluates."""
    return transacoes.where(F.col("data") >= timestamp_literal(since))


def with_value_bands(df: DataFrame, value: str = "valor") -> DataFrame:
    check_nan = dict(df.dtypes)[value] in ("float", "double")
    band = value_band(F.col(value), check_nan=check_nan)
    return df.withColumn("faixa_valor", band).withColumn("ordem_faixa_valor", value_band_order(band))


def enriched_purchases(transacoes: DataFrame, contratos: DataFrame, registry: DataFrame) -> DataFrame:
    """Recent purchases re-keyed and contract-enriched, before deduplication."""
    cols = ["transacaoid", "id", "loja", "data", "origem", "valor", "empreendimento", "contrato",
            "campanhaid"]
    return enrich_contracts(spread_rekey(purchases_since(transacoes).select(*cols), registry), contratos)


def transaction_fact(transacoes: DataFrame, contratos: DataFrame, registry: DataFrame) -> DataFrame:
    """One banded, enriched row per transaction id (null ids form one key)."""
    survivors = keep_first(enriched_purchases(transacoes, contratos, registry), ["transacaoid"], FACT_ORDER)
    return with_value_bands(survivors).select(*FACT_COLUMNS)


def dedupe_transactions(transacoes: DataFrame) -> DataFrame:
    """One raw purchase per transaction id, earliest purchase time first."""
    return keep_first(transacoes, ["transacaoid"], RAW_PURCHASE_ORDER)


def value_bands(transacoes: DataFrame) -> DataFrame:
    return with_value_bands(transacoes.select("transacaoid", "valor")).select(
        "transacaoid", "valor", "faixa_valor", "ordem_faixa_valor")


def interest_dimension(interesses: DataFrame, registry: DataFrame) -> DataFrame:
    """Brand interests with ids replaced by userids; repeats kept, text untouched."""
    return rekey(interesses, registry).select("userid", "marca", "origem")


def signup_fact(cadastros: DataFrame, registry: DataFrame) -> DataFrame:
    """Sign-ups re-keyed; every other column passes through and userid goes last."""
    return rekey(cadastros, registry)


def wifi_key(df: DataFrame) -> DataFrame:
    return df.withColumn("__source_key", namespace_id(F.col("id"), presets.WIFI_PREFIX))


def wifi_users(registry: DataFrame) -> DataFrame:
    """The only registry entries that a Wi-Fi row can match."""
    return registry.where(F.col("id").startswith(presets.WIFI_PREFIX))


def wifi_session_fact(sessions: DataFrame, registry: DataFrame) -> DataFrame:
    """Wi-Fi sessions re-keyed from portal user numbers (``WIFI-<id>``)."""
    keyed = wifi_key(sessions)
    return rekey(keyed, wifi_users(registry), key="__source_key", drop=("id", "__source_key")).select(*WIFI_SESSION_COLUMNS)


def wifi_behavior_dimension(metrics: DataFrame, registry: DataFrame) -> DataFrame:
    """Upstream visit metrics re-keyed; rows of merged users are not re-aggregated."""
    keyed = wifi_key(metrics)
    return rekey(keyed, wifi_users(registry), key="__source_key", drop=("id", "__source_key")).select(*WIFI_BEHAVIOR_COLUMNS)


def first_signup_date(cadastros: DataFrame, registry: DataFrame) -> DataFrame:
    """Sign-ups whose time is replaced by the user's earliest one, as fixed-format text.

    The earliest time is a grouped minimum (partially aggregated before the
    shuffle) joined back; adaptive execution splits the partition of a user with very
    many sign-ups.
    """
    signups = signup_fact(cadastros, registry)
    first = signups.groupBy(F.col("userid").alias("__uid")).agg(F.min("cadastro").alias("__first"))
    joined = signups.join(first, F.col("userid") == F.col("__uid"), "left").drop("__uid")
    text = F.date_format(F.col("__first"), "yyyy-MM-dd HH:mm:ss")
    cols = [text.alias("cadastro") if c == "cadastro" else F.col(c) for c in signups.columns]
    return joined.select(*cols)


TRANSACTION_FACT_SQL = """
WITH facts AS (
  SELECT t.transacaoid, r.userid, t.loja, t.data, t.origem, t.valor, t.empreendimento,
         t.contrato, t.campanhaid, c.rede, c.categoria, c.ramo
  FROM stg_transacoes t
  JOIN d_userid r ON t.id = r.id
  LEFT JOIN d_contratos c
    ON t.empreendimento IS NOT DISTINCT FROM c.ue AND t.contrato IS NOT DISTINCT FROM c.contrato
  WHERE t.data >= TIMESTAMP '2017-01-01 00:00:00'
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transacaoid
    ORDER BY data, userid, loja, origem, valor, empreendimento, contrato, campanhaid,
             rede, categoria, ramo) AS rn
  FROM facts
)
SELECT transacaoid, userid, loja, data, origem, valor,
       CASE WHEN valor IS NULL THEN 'desconhecido' WHEN valor < 100 THEN '< R$100'
            WHEN valor <= 300 THEN 'R$101 a R$300' WHEN valor <= 500 THEN 'R$301 a R$500'
            WHEN valor <= 750 THEN 'R$501 a R$750' WHEN valor <= 1000 THEN 'R$751 a R$1000'
            ELSE 'R$1000+' END AS faixa_valor,
       CAST(CASE WHEN valor IS NULL THEN 0 WHEN valor < 100 THEN 1 WHEN valor <= 300 THEN 2
            WHEN valor <= 500 THEN 3 WHEN valor <= 750 THEN 4 WHEN valor <= 1000 THEN 5
            ELSE 6 END AS INTEGER) AS ordem_faixa_valor,
       empreendimento, contrato, campanhaid, rede, categoria, ramo
FROM ranked WHERE rn = 1
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT transacaoid, id, loja, origem, empreendimento, contrato, campanhaid, data, valor, carregado_em
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transacaoid
    ORDER BY data, id, loja, origem, empreendimento, contrato, campanhaid, valor, carregado_em) AS rn
  FROM stg_transacoes)
WHERE rn = 1
"""

VALUE_BAND_SQL = """
SELECT transacaoid, valor,
       CASE WHEN valor IS NULL THEN 'desconhecido' WHEN valor < 100 THEN '< R$100'
            WHEN valor <= 300 THEN 'R$101 a R$300' WHEN valor <= 500 THEN 'R$301 a R$500'
            WHEN valor <= 750 THEN 'R$501 a R$750' WHEN valor <= 1000 THEN 'R$751 a R$1000'
            ELSE 'R$1000+' END AS faixa_valor,
       CAST(CASE WHEN valor IS NULL THEN 0 WHEN valor < 100 THEN 1 WHEN valor <= 300 THEN 2
            WHEN valor <= 500 THEN 3 WHEN valor <= 750 THEN 4 WHEN valor <= 1000 THEN 5
            ELSE 6 END AS INTEGER) AS ordem_faixa_valor
FROM stg_transacoes
"""

ENRICH_CONTRACTS_SQL = """
SELECT t.transacaoid, t.id, t.empreendimento, t.contrato, c.rede, c.categoria, c.ramo
FROM stg_transacoes t
LEFT JOIN d_contratos c
  ON t.empreendimento IS NOT DISTINCT FROM c.ue AND t.contrato IS NOT DISTINCT FROM c.contrato
"""

INTEREST_DIMENSION_SQL = """
SELECT r.userid, i.marca, i.origem FROM stg_interesses i JOIN d_userid r ON i.id = r.id
"""

SIGNUP_FACT_SQL = """
SELECT s.cadastro, s.empreendimento, s.canal, s.aceite_termos, r.userid
FROM stg_cadastros s JOIN d_userid r ON s.id = r.id
"""

FIRST_SIGNUP_DATE_SQL = """
WITH s AS (
  SELECT s.cadastro, s.empreendimento, s.canal, s.aceite_termos, r.userid
  FROM stg_cadastros s JOIN d_userid r ON s.id = r.id)
SELECT strftime(min(cadastro) OVER (PARTITION BY userid), '%Y-%m-%d %H:%M:%S') AS cadastro,
       empreendimento, canal, aceite_termos, userid
FROM s
"""

WIFI_SESSION_FACT_SQL = """
SELECT r.userid, w.empreendimento, w.started, w.closed
FROM historico_acessos_individuais_wifi w JOIN d_userid r ON 'WIFI-' || CAST(w.id AS VARCHAR) = r.id
"""

WIFI_BEHAVIOR_DIMENSION_SQL = """
SELECT r.userid, w.empreendimento, w.dia_favorito, w.ultima_visita, w.visitas, w.visitas_l30,
       w.visitas_l365, w.tempo_medio_conexao_minutos, w.cliente_lojista
FROM stg_agregacoes_acessos_individuais_wifi w
JOIN d_userid r ON 'WIFI-' || CAST(w.id AS VARCHAR) = r.id
"""
