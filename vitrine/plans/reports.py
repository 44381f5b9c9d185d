"""Reports over the mart: sales, customers, campaigns, identity quality and Wi-Fi usage.

Every report is a grouped aggregation (partially aggregated before its
shuffle) or a top-k with a partial group limit; none gathers a group or the
whole table into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import presets
from vitrine.functions.dates import timestamp_literal
from vitrine.functions.email import email_domain, repair_email
from vitrine.operators.ranking import global_rank
from vitrine.operators.survivors import keep_first
from vitrine.plans import facts
from vitrine.session import materialize

MONEY = "decimal(28,2)"


def _spend(col: str = "valor"):
    return F.sum(col).cast(MONEY)


def spend_by_value_band(fact: DataFrame) -> DataFrame:
    return fact.groupBy("faixa_valor", "ordem_faixa_valor").agg(
        F.countDistinct("userid").alias("customers"), F.count("*").alias("transactions"),
        _spend().alias("spend"))


def monthly_spend_by_chain(fact: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("data"), "month").alias("month")
    return fact.groupBy(month, "rede").agg(F.count("*").alias("transactions"),
                                           F.countDistinct("userid").alias("customers"),
                                           _spend().alias("spend"))


def store_daily_sales(fact: DataFrame) -> DataFrame:
    out = fact.groupBy("loja", "empreendimento", F.to_date("data").alias("day")).agg(
        F.count("*").alias("transactions"), _spend().alias("spend"), F.count("valor").alias("__n"))
    return out.select("loja", "empreendimento", "day", "transactions", "spend",
                      F.when(F.col("__n") > 0, F.col("spend").cast("double") / F.col("__n")).alias("avg_ticket"))


def top_customers_by_spend(fact: DataFrame, k: int = 10) -> DataFrame:
    per_user = (fact.where(F.col("empreendimento").isNotNull())
                .groupBy("empreendimento", "userid")
                .agg(_spend().alias("spend"), F.count("*").alias("transactions"))
                .where(F.col("spend").isNotNull()))
    w = Window.partitionBy("empreendimento").orderBy(F.col("spend").desc(), F.col("userid").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("empreendimento", "rank", "userid", "spend", "transactions")


def rfm_values(fact: DataFrame, as_of: dt.date) -> DataFrame:
    return fact.groupBy("userid").agg(
        F.datediff(F.lit(as_of), F.to_date(F.max("data"))).cast("int").alias("recency_days"),
        F.count("*").alias("frequency"),
        F.coalesce(F.sum("valor"), F.lit(0)).cast(MONEY).alias("monetary"))


def customer_rfm_scores(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Quintile-like 1..5 scores from global ranks (ties share a score)."""
    values = materialize(rfm_values(fact, as_of), "rfm-values")  # read by all three rankings

    def score(df, col, ascending, out):
        ranked = global_rank(df, [(col, ascending)], "__r")
        return ranked.withColumn(out, (1 + F.floor(5 * (F.col("__r") - 1) / F.col("__total"))).cast("int")).drop(
            "__r", "__total")

    scored = score(values, "frequency", True, "f_score")
    scored = score(scored, "monetary", True, "m_score")
    scored = score(scored, "recency_days", False, "r_score")
    return scored.select("userid", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def chain_affinity(fact: DataFrame) -> DataFrame:
    """Common buyers and lift of every pair of store chains; a lift above 1 means that they share more than by chance.

    A buyer's chains are gathered once per buyer, at most as many as there are chains, and paired inside that row.
    """
    chains = (fact.where(F.col("rede").isNotNull()).groupBy("userid")
              .agg(F.array_sort(F.collect_set("rede")).alias("chains")))
    chains = materialize(chains, "buyer-chains")
    buyers = chains.select(F.explode("chains").alias("chain")).groupBy("chain").agg(F.count("*").alias("buyers"))
    later = lambda chain, i: F.transform(F.slice("chains", i + 2, F.size("chains")), lambda other: F.struct(
        chain.alias("chain_a"), other.alias("chain_b")))
    both = (chains.select(F.explode(F.flatten(F.transform("chains", later))).alias("pair"))
            .groupBy("pair.chain_a", "pair.chain_b").agg(F.count("*").alias("buyers_both")))
    of = lambda side: buyers.select(F.col("chain").alias(f"chain_{side}"), F.col("buyers").alias(f"buyers_{side}"))
    total = chains.agg(F.count("*").alias("n"))  # one row
    return (both.join(of("a"), "chain_a").join(of("b"), "chain_b").crossJoin(F.broadcast(total)).select(
        "chain_a", "chain_b", "buyers_a", "buyers_b", "buyers_both",
        (F.col("buyers_both") * F.col("n") / (F.col("buyers_a") * F.col("buyers_b"))).alias("lift")))


def reconcile_purchases(transacoes: DataFrame, fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows and spend of the purchase feed per venue and outcome: published in ``fact``, or why not.

    Published rows are those of the fact itself.  Taking them from the registered recent purchases leaves the rows
    that others displaced: those without a transaction id and those that repeat one.
    """
    spend = F.coalesce(F.col("valor"), F.lit(0)).cast("decimal(28,2)")
    known = registry.select("id").distinct().withColumn("registered", F.lit(True))
    recent = F.col("data") >= timestamp_literal(presets.PURCHASES_SINCE)
    displaced = F.when(F.col("transacaoid").isNull(), "no transaction id").otherwise("repeated")
    feed = transacoes.join(known, "id", "left").select(
        "empreendimento", F.when(~recent, "too old").when(F.col("registered").isNull(), "unregistered")
        .otherwise(displaced).alias("outcome"), F.lit(1).alias("rows"), spend.alias("spend"))
    published = fact.select("empreendimento", F.explode(F.array(
        F.struct(F.lit("published").alias("outcome"), F.lit(1).alias("rows"), spend.alias("spend")),
        F.struct(displaced.alias("outcome"), F.lit(-1).alias("rows"), (-spend).cast("decimal(28,2)").alias("spend")),
    )).alias("x")).select("empreendimento", "x.*")
    return feed.unionByName(published).groupBy("empreendimento", "outcome").agg(
        F.sum("rows").alias("rows"), F.sum("spend").cast("decimal(28,2)").alias("spend")).where(F.col("rows") > 0)


def campaign_performance(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("campanhaid").isNotNull()).groupBy("campanhaid").agg(
        F.count("*").alias("transactions"), F.countDistinct("userid").alias("customers"),
        _spend().alias("spend"), F.min("data").alias("first_purchase"), F.max("data").alias("last_purchase"))


def first_signups(signups: DataFrame) -> DataFrame:
    return (signups.where(F.col("cadastro").isNotNull()).groupBy("userid")
            .agg(F.min("cadastro").alias("first_signup")))


def signup_to_first_purchase(signups: DataFrame, fact: DataFrame) -> DataFrame:
    first_buy = fact.groupBy("userid").agg(F.min("data").alias("first_purchase"))
    out = first_signups(signups).join(first_buy, "userid")
    return out.select("userid", "first_signup", "first_purchase",
                      F.datediff(F.to_date("first_purchase"), F.to_date("first_signup")).cast("int")
                      .alias("days_to_first_purchase"))


def signup_cohort_retention(signups: DataFrame, fact: DataFrame) -> DataFrame:
    cohorts = first_signups(signups).select("userid", F.trunc(F.to_date("first_signup"), "month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    months = fact.select("userid", F.trunc(F.to_date("data"), "month").alias("m")).distinct()
    joined = months.join(cohorts, "userid")
    since = ((F.year("m") - F.year("cohort")) * 12 + F.month("m") - F.month("cohort")).cast("int")
    active = (joined.withColumn("months_since", since).where(F.col("months_since") >= 0)
              .groupBy("cohort", "months_since").agg(F.countDistinct("userid").alias("active_users")))
    return active.join(sizes, "cohort").select("cohort", "months_since", "cohort_size", "active_users")


def wifi_visit_to_purchase(fact: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per venue, how many visits (one per user and day) were followed by a purchase there after how many days.

    Visits and purchases are read backwards in time, one row per day, so none is paired with all others.
    """
    keys = ["userid", "empreendimento"]
    visits = sessions.where(F.col("started").isNotNull()).select(
        *keys, F.to_date("started").alias("day"), F.lit(None).cast("date").alias("bought")).distinct()
    purchases = fact.where(F.col("empreendimento").isNotNull()).select(
        *keys, F.to_date("data").alias("day"), F.to_date("data").alias("bought")).distinct()
    backwards = Window.partitionBy(*keys).orderBy(F.col("day").desc(), F.col("bought").desc_nulls_last())
    following = F.last("bought", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (visits.unionByName(purchases).withColumn("following", following).where(F.col("bought").isNull())
            .groupBy("empreendimento", F.date_diff("following", "day").alias("days_to_purchase"))
            .agg(F.count("*").alias("visits")))


def cross_channel_customers(fact: DataFrame, sessions: DataFrame) -> DataFrame:
    buyers = (fact.where(F.col("empreendimento").isNotNull()).select("empreendimento", "userid")
              .distinct().withColumn("__buys", F.lit(True)))
    wifi = (sessions.where(F.col("empreendimento").isNotNull()).select("empreendimento", "userid")
            .distinct().withColumn("__wifi", F.lit(True)))
    both = buyers.join(wifi, ["empreendimento", "userid"], "full_outer")
    return both.groupBy("empreendimento").agg(
        F.count(F.when(F.col("__buys"), 1)).alias("buyers"),
        F.count(F.when(F.col("__wifi"), 1)).alias("wifi_users"),
        F.count(F.when(F.col("__buys") & F.col("__wifi"), 1)).alias("both"))


def duplicate_identity_report(clientes: DataFrame, registry: DataFrame) -> DataFrame:
    rows = clientes.where(F.col("cpf").isNotNull()).select("id", "cpf").join(registry, "id")
    out = rows.groupBy("cpf").agg(F.countDistinct("userid").alias("userids"),
                                  F.countDistinct("id").alias("records"))
    return out.where(F.col("userids") >= 2)


def records_per_user(registry: DataFrame) -> DataFrame:
    prefix = F.substring_index(F.col("id"), "-", 1)
    return registry.groupBy("userid").agg(F.count("*").alias("ids"),
                                          F.array_sort(F.collect_set(prefix)).alias("systems"))


def email_domain_summary(clientes: DataFrame) -> DataFrame:
    repaired = clientes.select(repair_email(F.col("email")).alias("e"))
    with_domain = repaired.select("e", email_domain(F.col("e")).alias("domain")).where(F.col("domain").isNotNull())
    return with_domain.groupBy("domain").agg(F.count("*").alias("records"),
                                             F.countDistinct("e").alias("addresses"))


def contract_key_conflicts(contratos: DataFrame) -> DataFrame:
    whole = F.struct(*[F.col(c) for c in contratos.columns])
    out = contratos.groupBy("ue", "contrato").agg(
        F.count("*").alias("rows"), F.countDistinct("rede").alias("redes"),
        F.countDistinct(whole).alias("__distinct"))
    return out.where(F.col("rows") >= 2).select(
        "ue", "contrato", "rows", "redes", (F.col("rows") - F.col("__distinct")).alias("whole_copies"))


def _minutes(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 60_000_000.0


def wifi_visit_metrics(sessions: DataFrame, as_of: dt.datetime) -> DataFrame:
    s = sessions.where(F.col("id").isNotNull() & F.col("started").isNotNull()).select(
        "id", "empreendimento", "started", "closed").distinct()
    valid_close = F.col("closed").isNotNull() & (F.col("closed") >= F.col("started"))
    metrics = s.groupBy("id", "empreendimento").agg(
        F.count("*").alias("visitas"),
        F.count(F.when(F.col("started") >= timestamp_literal(as_of - dt.timedelta(days=30)), 1)).alias("visitas_l30"),
        F.count(F.when(F.col("started") >= timestamp_literal(as_of - dt.timedelta(days=365)), 1)).alias("visitas_l365"),
        F.max("started").alias("ultima_visita"),
        F.avg(F.when(valid_close, _minutes("started", "closed"))).alias("tempo_medio_conexao_minutos"))
    per_day = s.groupBy("id", "empreendimento", F.dayofweek("started").alias("dow")).agg(F.count("*").alias("n"))
    favourite = per_day.groupBy("id", "empreendimento").agg(
        F.max(F.struct(F.col("n"), (-F.col("dow")).alias("neg_dow"))).alias("__fav"))
    names = F.array(*[F.lit(n) for n in presets.WEEKDAYS_PT])
    favourite = favourite.select("id", "empreendimento",
                                 F.element_at(names, (-F.col("__fav.neg_dow")).cast("int")).alias("dia_favorito"))
    return metrics.join(favourite, ["id", "empreendimento"]).select(
        "id", "empreendimento", "dia_favorito", "ultima_visita", "visitas", "visitas_l30", "visitas_l365",
        "tempo_medio_conexao_minutos")


def wifi_occupancy_15min(sessions: DataFrame) -> DataFrame:
    """Distinct devices per venue and quarter hour, a session counting in every window it overlaps."""
    s = sessions.where(F.col("id").isNotNull() & F.col("started").isNotNull() & F.col("closed").isNotNull()
                       & (F.col("closed") > F.col("started"))).select("id", "empreendimento", "started", "closed")
    first = F.window("started", "15 minutes").start
    last = F.window(F.col("closed") - F.expr("INTERVAL 1 MICROSECOND"), "15 minutes").start
    windows = s.select("id", "empreendimento",
                       F.explode(F.sequence(first, last, F.expr("INTERVAL 15 MINUTES"))).alias("window_start"))
    return windows.groupBy("empreendimento", "window_start").agg(F.countDistinct("id").alias("devices"))


def wifi_dwell_by_venue_hour(sessions: DataFrame) -> DataFrame:
    s = sessions.where(F.col("started").isNotNull())
    valid_close = F.col("closed").isNotNull() & (F.col("closed") >= F.col("started"))
    return s.groupBy("empreendimento", F.hour("started").cast("int").alias("hour")).agg(
        F.count("*").alias("sessions"), F.count(F.when(F.col("closed").isNull(), 1)).alias("open_sessions"),
        F.avg(F.when(valid_close, _minutes("started", "closed"))).alias("avg_minutes"))


def approx_distinct_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    s = sessions.where(F.col("id").isNotNull() & F.col("started").isNotNull())
    return s.groupBy("empreendimento", F.to_date("started").alias("day")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("est_devices"))


def approx_spend_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    f = fact.where(F.col("valor").isNotNull())
    q = F.percentile_approx("valor", [0.5, 0.9, 0.99], accuracy)
    out = f.groupBy("rede").agg(F.count("*").alias("n"), q.alias("__q"))
    return out.select("rede", "n", *[F.col("__q")[i].cast("decimal(18,2)").alias(n)
                                     for i, n in enumerate(["p50", "p90", "p99"])])


def late_arrivals(transacoes: DataFrame) -> DataFrame:
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("data"), F.col("carregado_em")) / 1_000_000)
    late = F.col("carregado_em") > F.col("data") + F.expr("INTERVAL 24 HOURS")
    return transacoes.groupBy(F.to_date("carregado_em").alias("load_day")).agg(
        F.count("*").alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"))


def venue_sales_hourly(transacoes: DataFrame) -> DataFrame:
    return transacoes.groupBy("empreendimento", F.window("data", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("transactions"), _spend().alias("spend"))


def _with_fact(body: str) -> str:
    from vitrine.plans.facts import TRANSACTION_FACT_SQL
    return f"WITH fact AS ({TRANSACTION_FACT_SQL})\n{body}"


SPEND_BY_VALUE_BAND_SQL = _with_fact("""
SELECT faixa_valor, ordem_faixa_valor, count(DISTINCT userid) AS customers, count(*) AS transactions,
       CAST(sum(valor) AS DECIMAL(28,2)) AS spend
FROM fact GROUP BY faixa_valor, ordem_faixa_valor
""")

MONTHLY_SPEND_BY_CHAIN_SQL = _with_fact("""
SELECT CAST(date_trunc('month', data) AS DATE) AS month, rede, count(*) AS transactions,
       count(DISTINCT userid) AS customers, CAST(sum(valor) AS DECIMAL(28,2)) AS spend
FROM fact GROUP BY 1, 2
""")

STORE_DAILY_SALES_SQL = _with_fact("""
SELECT loja, empreendimento, CAST(data AS DATE) AS day, count(*) AS transactions,
       CAST(sum(valor) AS DECIMAL(28,2)) AS spend,
       CAST(sum(valor) AS DOUBLE) / nullif(count(valor), 0) AS avg_ticket
FROM fact GROUP BY 1, 2, 3
""")

TOP_CUSTOMERS_BY_SPEND_SQL = _with_fact("""
SELECT empreendimento, rank, userid, spend, transactions FROM (
  SELECT empreendimento, userid, spend, transactions,
         CAST(row_number() OVER (PARTITION BY empreendimento ORDER BY spend DESC, userid) AS INTEGER) AS rank
  FROM (SELECT empreendimento, userid, CAST(sum(valor) AS DECIMAL(28,2)) AS spend, count(*) AS transactions
        FROM fact WHERE empreendimento IS NOT NULL GROUP BY 1, 2) WHERE spend IS NOT NULL)
WHERE rank <= 10
""")

CUSTOMER_RFM_SCORES_SQL = _with_fact("""
, v AS (
  SELECT userid, CAST(date_diff('day', CAST(max(data) AS DATE), DATE '2026-12-02') AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS monetary
  FROM fact GROUP BY userid),
r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
         rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n FROM v)
SELECT userid, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM r
""")

CHAIN_AFFINITY_SQL = f"""
WITH facts AS ({facts.TRANSACTION_FACT_SQL}),
buys AS (SELECT DISTINCT userid, rede FROM facts WHERE rede IS NOT NULL),
buyers AS (SELECT rede, count(*) AS n FROM buys GROUP BY rede)
SELECT a.rede AS chain_a, b.rede AS chain_b, any_value(x.n) AS buyers_a, any_value(y.n) AS buyers_b, count(*) AS buyers_both,
       count(*) * (SELECT count(DISTINCT userid) FROM buys) / (any_value(x.n) * any_value(y.n)) AS lift
FROM buys a JOIN buys b ON a.userid = b.userid AND a.rede < b.rede
JOIN buyers x ON x.rede = a.rede JOIN buyers y ON y.rede = b.rede
GROUP BY a.rede, b.rede
"""

# A row of the feed is published if it is the one behind the fact's row; other columns only tell equal rows apart.
RECONCILE_PURCHASES_SQL = """
WITH feed AS (
    SELECT t.*, r.userid, row_number() OVER () AS n FROM stg_transacoes t LEFT JOIN d_userid r USING (id)
), enriched AS (
    SELECT f.*, c.rede, c.categoria, c.ramo FROM feed f LEFT JOIN d_contratos c
    ON f.empreendimento IS NOT DISTINCT FROM c.ue AND f.contrato IS NOT DISTINCT FROM c.contrato
    WHERE data >= TIMESTAMP '2017-01-01' AND userid IS NOT NULL
), published AS (
    SELECT n FROM enriched QUALIFY row_number() OVER (PARTITION BY transacaoid ORDER BY data, userid, loja, origem, valor,
                                                      empreendimento, contrato, campanhaid, rede, categoria, ramo, n) = 1
)
SELECT empreendimento, CASE WHEN data < TIMESTAMP '2017-01-01' THEN 'too old' WHEN userid IS NULL THEN 'unregistered'
                            WHEN n IN (SELECT n FROM published) THEN 'published'
                            WHEN transacaoid IS NULL THEN 'no transaction id' ELSE 'repeated' END AS outcome,
       count(*) AS rows, CAST(coalesce(sum(valor), 0) AS DECIMAL(28, 2)) AS spend
FROM feed GROUP BY ALL
"""

CAMPAIGN_PERFORMANCE_SQL = _with_fact("""
SELECT campanhaid, count(*) AS transactions, count(DISTINCT userid) AS customers,
       CAST(sum(valor) AS DECIMAL(28,2)) AS spend, min(data) AS first_purchase, max(data) AS last_purchase
FROM fact WHERE campanhaid IS NOT NULL GROUP BY campanhaid
""")

_SIGNUPS = """signups AS (
  SELECT r.userid, s.cadastro FROM stg_cadastros s JOIN d_userid r ON s.id = r.id)"""

SIGNUP_TO_FIRST_PURCHASE_SQL = _with_fact(f"""
, {_SIGNUPS},
fs AS (SELECT userid, min(cadastro) AS first_signup FROM signups WHERE cadastro IS NOT NULL GROUP BY userid),
fp AS (SELECT userid, min(data) AS first_purchase FROM fact GROUP BY userid)
SELECT fs.userid, first_signup, first_purchase,
       CAST(date_diff('day', CAST(first_signup AS DATE), CAST(first_purchase AS DATE)) AS INTEGER)
         AS days_to_first_purchase
FROM fs JOIN fp ON fs.userid = fp.userid
""")

SIGNUP_COHORT_RETENTION_SQL = _with_fact(f"""
, {_SIGNUPS},
c AS (SELECT userid, CAST(date_trunc('month', min(cadastro)) AS DATE) AS cohort
      FROM signups WHERE cadastro IS NOT NULL GROUP BY userid),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
m AS (SELECT DISTINCT userid, CAST(date_trunc('month', data) AS DATE) AS m FROM fact),
a AS (SELECT c.cohort, CAST((year(m.m) - year(c.cohort)) * 12 + month(m.m) - month(c.cohort) AS INTEGER)
             AS months_since, m.userid
      FROM m JOIN c ON m.userid = c.userid)
SELECT a.cohort, months_since, cohort_size, count(DISTINCT userid) AS active_users
FROM a JOIN sz ON a.cohort = sz.cohort WHERE months_since >= 0
GROUP BY a.cohort, months_since, cohort_size
""")

WIFI_VISIT_TO_PURCHASE_SQL = _with_fact("""
, visits AS (SELECT DISTINCT r.userid, h.empreendimento, CAST(h.started AS DATE) AS day
             FROM historico_acessos_individuais_wifi h JOIN d_userid r ON 'WIFI-' || CAST(h.id AS VARCHAR) = r.id
             WHERE h.started IS NOT NULL),
answered AS (SELECT v.userid, v.empreendimento, v.day, min(CAST(f.data AS DATE)) AS bought
             FROM visits v LEFT JOIN fact f ON v.userid = f.userid AND v.empreendimento = f.empreendimento
                                           AND CAST(f.data AS DATE) >= v.day
             GROUP BY ALL)
SELECT empreendimento, CAST(bought - day AS INTEGER) AS days_to_purchase, count(*) AS visits
FROM answered GROUP BY ALL
""")

CROSS_CHANNEL_CUSTOMERS_SQL = _with_fact("""
, b AS (SELECT DISTINCT empreendimento, userid FROM fact WHERE empreendimento IS NOT NULL),
w AS (SELECT DISTINCT h.empreendimento, r.userid FROM historico_acessos_individuais_wifi h
      JOIN d_userid r ON 'WIFI-' || CAST(h.id AS VARCHAR) = r.id WHERE h.empreendimento IS NOT NULL),
j AS (SELECT coalesce(b.empreendimento, w.empreendimento) AS empreendimento,
             b.userid IS NOT NULL AS buys, w.userid IS NOT NULL AS wifi
      FROM b FULL OUTER JOIN w ON b.empreendimento = w.empreendimento AND b.userid = w.userid)
SELECT empreendimento, count(*) FILTER (WHERE buys) AS buyers, count(*) FILTER (WHERE wifi) AS wifi_users,
       count(*) FILTER (WHERE buys AND wifi) AS both
FROM j GROUP BY empreendimento
""")

DUPLICATE_IDENTITY_REPORT_SQL = """
SELECT c.cpf, count(DISTINCT r.userid) AS userids, count(DISTINCT c.id) AS records
FROM stg_clientes c JOIN d_userid r ON c.id = r.id
WHERE c.cpf IS NOT NULL GROUP BY c.cpf HAVING count(DISTINCT r.userid) >= 2
"""

RECORDS_PER_USER_SQL = """
SELECT userid, count(*) AS ids, list_sort(list_distinct(list(split_part(id, '-', 1)))) AS systems
FROM d_userid GROUP BY userid
"""

CONTRACT_KEY_CONFLICTS_SQL = """
WITH g AS (
  SELECT ue, contrato, count(*) AS rows, count(DISTINCT rede) AS redes FROM d_contratos GROUP BY ue, contrato),
d AS (
  SELECT ue, contrato, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM d_contratos) GROUP BY ue, contrato)
SELECT g.ue, g.contrato, rows, redes, rows - distinct_rows AS whole_copies
FROM g JOIN d ON g.ue IS NOT DISTINCT FROM d.ue AND g.contrato IS NOT DISTINCT FROM d.contrato
WHERE rows >= 2
"""

WIFI_DWELL_BY_VENUE_HOUR_SQL = """
SELECT empreendimento, CAST(hour(started) AS INTEGER) AS hour, count(*) AS sessions,
       count(*) FILTER (WHERE closed IS NULL) AS open_sessions,
       avg(CASE WHEN closed >= started THEN date_diff('microsecond', started, closed) / 60000000.0 END)
         AS avg_minutes
FROM historico_acessos_individuais_wifi WHERE started IS NOT NULL GROUP BY 1, 2
"""

WIFI_VISIT_METRICS_SQL = """
WITH s AS (
  SELECT DISTINCT id, empreendimento, started, closed FROM historico_acessos_individuais_wifi
  WHERE id IS NOT NULL AND started IS NOT NULL),
m AS (
  SELECT id, empreendimento, count(*) AS visitas,
         count(*) FILTER (WHERE started >= TIMESTAMP '2026-12-02' - INTERVAL 30 DAY) AS visitas_l30,
         count(*) FILTER (WHERE started >= TIMESTAMP '2026-12-02' - INTERVAL 365 DAY) AS visitas_l365,
         max(started) AS ultima_visita,
         avg(CASE WHEN closed >= started THEN date_diff('microsecond', started, closed) / 60000000.0 END)
           AS tempo_medio_conexao_minutos
  FROM s GROUP BY 1, 2),
d AS (
  SELECT id, empreendimento, dayofweek(started) AS dow, count(*) AS n FROM s GROUP BY 1, 2, 3),
f AS (
  SELECT id, empreendimento, dow, row_number() OVER (PARTITION BY id, empreendimento ORDER BY n DESC, dow) AS rn
  FROM d)
SELECT m.id, m.empreendimento,
       ['domingo', 'segunda-feira', 'terça-feira', 'quarta-feira', 'quinta-feira', 'sexta-feira', 'sábado'][f.dow + 1]
         AS dia_favorito,
       ultima_visita, visitas, visitas_l30, visitas_l365, tempo_medio_conexao_minutos
FROM m JOIN f ON m.id = f.id AND m.empreendimento = f.empreendimento AND f.rn = 1
"""

WIFI_OCCUPANCY_15MIN_SQL = """
WITH s AS (
  SELECT id, empreendimento, started, closed FROM historico_acessos_individuais_wifi
  WHERE id IS NOT NULL AND started IS NOT NULL AND closed IS NOT NULL AND closed > started),
w AS (
  SELECT id, empreendimento,
         unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, started),
                                time_bucket(INTERVAL 15 MINUTE, closed - INTERVAL 1 MICROSECOND),
                                INTERVAL 15 MINUTE)) AS window_start
  FROM s)
SELECT empreendimento, window_start, count(DISTINCT id) AS devices FROM w GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(carregado_em AS DATE) AS load_day, count(*) AS rows,
       count(*) FILTER (WHERE carregado_em > data + INTERVAL 24 HOUR) AS late_rows,
       max(CAST(floor(date_diff('microsecond', data, carregado_em) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM stg_transacoes GROUP BY 1
"""

VENUE_SALES_HOURLY_SQL = """
SELECT empreendimento, date_trunc('hour', data) AS window_start, count(*) AS transactions,
       CAST(sum(valor) AS DECIMAL(28,2)) AS spend
FROM stg_transacoes GROUP BY 1, 2
"""



def _email_domain_summary_sql() -> str:
    from vitrine.plans.customers import _email_sql
    return f"""
WITH e AS (SELECT {_email_sql('email')} AS e FROM stg_clientes WHERE email IS NOT NULL)
SELECT lower(split_part(e, '@', -1)) AS domain, count(*) AS records, count(DISTINCT e) AS addresses
FROM e WHERE position('@' IN e) > 0 GROUP BY 1
"""


EMAIL_DOMAIN_SUMMARY_SQL = _email_domain_summary_sql()
