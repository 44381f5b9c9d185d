"""One wide row per customer from all tables of the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_360(profiles: DataFrame, signups: DataFrame, purchases: DataFrame, sessions: DataFrame,
                 interests: DataFrame) -> DataFrame:
    """Profile, first sign-up, purchases, Wi-Fi use and brands of every customer in ``profiles``.

    The other tables carry userids; ``interests`` holds canonical brands.  Each is summed up per customer before it is
    joined, so activities don't multiply each other.  The favourite venue is the one with most purchases, ties going to
    the smallest name.  Without activity counts are 0, brands an empty list and other values null.
    """
    venues = purchases.groupBy("userid", "empreendimento").agg(
        F.count("*").alias("n"), F.sum("valor").alias("spend"), F.max("data").alias("last"))
    named = F.when(F.col("empreendimento").isNotNull(), F.struct(-F.col("n"), F.col("empreendimento").alias("venue")))
    bought = venues.groupBy("userid").agg(
        F.sum("n").alias("transactions"), F.sum("spend").alias("spend"), F.max("last").alias("last_purchase"),
        F.min(named)["venue"].alias("favourite_venue"))
    first = signups.groupBy("userid").agg(F.min("cadastro").alias("first_signup"))
    online = sessions.groupBy("userid").agg(F.count("*").alias("wifi_sessions"), F.max("started").alias("last_wifi"))
    brands = interests.groupBy("userid").agg(F.array_sort(F.collect_set("marca")).alias("marcas"))
    rows = profiles.select("userid", "nome", "genero", "faixa_etaria")
    for part in (first, bought, online, brands):
        rows = rows.join(part, "userid", "left")
    return rows.select(
        "userid", "nome", "genero", "faixa_etaria", "first_signup", F.coalesce("transactions", F.lit(0)).alias("transactions"),
        F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"), "last_purchase", "favourite_venue",
        F.coalesce("wifi_sessions", F.lit(0)).alias("wifi_sessions"), "last_wifi",
        F.coalesce("marcas", F.array().cast("array<string>")).alias("marcas"))


# Over the mart's tables, with canonical brands in d_interesses.
CUSTOMER_360_SQL = """
SELECT userid, nome, genero, faixa_etaria,
       (SELECT min(cadastro) FROM f_cadastros x WHERE x.userid = c.userid) AS first_signup,
       (SELECT count(*) FROM f_transacoes x WHERE x.userid = c.userid) AS transactions,
       CAST(coalesce((SELECT sum(valor) FROM f_transacoes x WHERE x.userid = c.userid), 0) AS DECIMAL(28, 2)) AS spend,
       (SELECT max(data) FROM f_transacoes x WHERE x.userid = c.userid) AS last_purchase,
       (SELECT empreendimento FROM f_transacoes x WHERE x.userid = c.userid AND empreendimento IS NOT NULL
        GROUP BY empreendimento ORDER BY count(*) DESC, empreendimento LIMIT 1) AS favourite_venue,
       (SELECT count(*) FROM f_historico_acessos_individuais_wifi x WHERE x.userid = c.userid) AS wifi_sessions,
       (SELECT max(started) FROM f_historico_acessos_individuais_wifi x WHERE x.userid = c.userid) AS last_wifi,
       coalesce((SELECT list(DISTINCT marca ORDER BY marca) FROM d_interesses x WHERE x.userid = c.userid AND marca IS NOT NULL), []) AS marcas
FROM d_clientes c
"""
