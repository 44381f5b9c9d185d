"""Publishing the mart: full refresh, restart, test-mode sampling, merges and quality checks.

A refresh is a numbered run.  It first extends the identity registry and
saves it as a new version of ``d_userid``; every fact is then re-keyed
through that saved snapshot (read back, so the plan that reads the registry
never overwrites it).  Each of the six other tables is replaced by a full
reload.  Commits are atomic (see
``vitrine.sources.store``), and a finished run becomes one snapshot of all seven
tables: who reads through ``vitrine.sources.snapshots`` never joins tables of
different runs.

Each run keeps a manifest of the version it wrote of every table.  A run that
stopped part-way is resumed when it was the last one and its inputs are unchanged:
tables in its manifest are kept and the rest is rebuilt.  With other inputs a new
run starts from the registry saved last, so ids already assigned keep their userid.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import presets
from vitrine.functions.identity import namespace_id
from vitrine.operators.rekey import unmatched
from vitrine.operators.survivors import keep_first
from vitrine.plans import customers, facts, identity
from vitrine.sources import fs
from vitrine.sources.json_members import read_members
from vitrine.sources.snapshots import Snapshots
from vitrine.sources.store import TableStore
from vitrine.sources.tables import STAGING_TABLES
from vitrine.session import materialize

REGISTRY_TABLE = "d_userid"
# Userids that were merged into another one, each with the userid that took its place.
REPLACED_TABLE = "d_userid_substituidos"
MART_TABLES = ["d_userid", "d_clientes", "f_transacoes", "d_interesses", "f_cadastros",
               "f_historico_acessos_individuais_wifi", "d_comportamento_wifi"]


# Ids and userids of erased customers, kept only so that refreshes don't register them again.
ERASED_TABLE = "d_userid_apagados"

# Of several profiles of one customer the newest stays; further columns only break ties.
PROFILE_ORDER = [("atualizado", False), *((c, True) for c in customers.DIMENSION_COLUMNS if c not in ("userid", "atualizado"))]


class RunLog:
    """Run numbers with their inputs, manifests and completion markers, kept beside the mart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/_runs"

    def _names(self, kind: str) -> list[str]:
        return fs.list_names(self.spark, f"{self.root}/{kind}")

    def resume_or_start(self, inputs: str) -> str:
        """The last run if it is unfinished and had the same inputs, else a new one."""
        started = sorted(self._names("started"))
        last, _, had = started[-1].partition("-") if started else ("0", "", "")
        if had == inputs and last not in self._names("done"):
            return last
        run = f"{int(last) + 1:012d}"
        fs.touch(self.spark, f"{self.root}/started/{run}-{inputs}")
        return run

    def written(self, run: str) -> dict[str, str]:
        """Table -> version, as far as the run has published."""
        return dict(name.split("=") for name in self._names(f"written/{run}"))

    def wrote(self, run: str, table: str, version: str) -> None:
        fs.touch(self.spark, f"{self.root}/written/{run}/{table}={version}")

    def finish(self, run: str) -> None:
        fs.touch(self.spark, f"{self.root}/done/{run}")


def inputs_state(inputs: dict[str, DataFrame], as_of: dt.date) -> str:
    """A short name for the inputs' contents: how they are read and their files' state, or a sum of row hashes."""
    parts = [str(as_of)]
    for name, df in sorted(inputs.items()):
        files = df.inputFiles()
        plan = df._jdf.queryExecution().analyzed().canonicalized().toString()
        parts += [name, plan, *fs.file_states(df.sparkSession, files)]
        if not files:
            row = F.xxhash64(*df.columns).cast("decimal(38,0)")
            parts.append(str(df.agg(F.count("*"), F.sum(row)).first()))
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def previous_registry(store: TableStore, seed: DataFrame | None) -> DataFrame:
    """The current registry snapshot, else the imported seed; only a missing registry is empty."""
    if store.exists(REGISTRY_TABLE):
        return store.read(REGISTRY_TABLE)
    if seed is not None:
        return seed.select("id", "userid")
    return store.spark.createDataFrame([], "id string, userid string")


def build_tables(inputs: dict[str, DataFrame], registry: DataFrame, as_of: dt.date,
                 filled: Callable[[], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The six tables published after the registry, each built from the saved registry."""
    return {
        "d_clientes": lambda: customers.customer_dimension(inputs["stg_clientes"], registry,
                                                           inputs["lexico_nomes"], as_of, filled()),
        "f_transacoes": lambda: facts.transaction_fact(inputs["stg_transacoes"], inputs["d_contratos"], registry),
        "d_interesses": lambda: facts.interest_dimension(inputs["stg_interesses"], registry),
        "f_cadastros": lambda: facts.signup_fact(inputs["stg_cadastros"], registry),
        "f_historico_acessos_individuais_wifi": lambda: facts.wifi_session_fact(
            inputs["historico_acessos_individuais_wifi"], registry),
        "d_comportamento_wifi": lambda: facts.wifi_behavior_dimension(
            inputs["stg_agregacoes_acessos_individuais_wifi"], registry),
    }


def refresh(spark: SparkSession, inputs: dict[str, DataFrame], mart_root: str, as_of: dt.date,
            on_published: Callable[[str], None] | None = None, parallel: int = 3) -> list[str]:
    """Run (or resume) a full refresh; returns the names of the tables published.

    ``inputs`` holds the seven staging tables, ``lexico_nomes`` and, for the
    first run only, ``d_userid`` (the registry to import).  Once the registry
    is saved the six other tables are independent; up to ``parallel`` of them
    are built at the same time so their jobs share the cluster.
    """
    store = TableStore(spark, mart_root)
    log = RunLog(spark, mart_root)
    run = log.resume_or_start(inputs_state(inputs, as_of))
    written = log.written(run)
    cache: dict[str, DataFrame] = {}

    def filled() -> DataFrame:
        if "filled" not in cache:
            cache["filled"] = materialize(customers.cpf_filled_records(inputs["stg_clientes"]), "clientes-cpf")
        return cache["filled"]

    def publish(name: str, df: DataFrame, keep_definition: bool = True) -> None:
        written[name] = store.publish(name, df, keep_definition=keep_definition)
        log.wrote(run, name, written[name])
        if on_published:
            on_published(name)

    if REGISTRY_TABLE not in written:
        before = previous_registry(store, inputs.get("d_userid"))
        erased = erased_pairs(store)
        known = before if erased is None else before.unionByName(erased)
        new_pairs = customers.new_user_ids(inputs["stg_clientes"], known, filled())
        if store.exists(REPLACED_TABLE):
            new_pairs = identity.follow_replacements(new_pairs, store.read(REPLACED_TABLE))
        if erased is not None:  # new records of erased customers join them
            new_pairs = materialize(new_pairs, "new-pairs")
            userids = erased.select("userid").distinct()
            store.publish(ERASED_TABLE, erased.unionByName(new_pairs.join(userids, "userid", "left_semi").select("id", "userid")))
            new_pairs = new_pairs.join(userids, "userid", "left_anti")
        publish(REGISTRY_TABLE, before.unionByName(new_pairs), keep_definition=False)
    registry, erased = store.read(REGISTRY_TABLE, written[REGISTRY_TABLE]), erased_pairs(store)
    if erased is not None:  # their purchases still displace repeats, so that other customers' rows stay the same
        registry = registry.unionByName(erased)
    pending = {name: build for name, build in build_tables(inputs, registry, as_of, filled).items()
               if name not in written}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(lambda n: publish(n, without_users(pending[n](), erased)), name) for name in pending]:
            future.result()
    Snapshots(store).publish(written, str(as_of))
    log.finish(run)
    return MART_TABLES


def publish_from_registry(store: TableStore, inputs: dict[str, DataFrame], as_of: dt.date) -> None:
    """Publish the mart for the registry in ``inputs`` as it is, without registering anyone."""
    versions = {REGISTRY_TABLE: store.publish(REGISTRY_TABLE, inputs["d_userid"].select("id", "userid"))}
    filled = materialize(customers.cpf_filled_records(inputs["stg_clientes"]), "clientes-cpf")
    for name, build in build_tables(inputs, store.read(REGISTRY_TABLE), as_of, lambda: filled).items():
        versions[name] = store.publish(name, build())
    Snapshots(store).publish(versions, str(as_of))


def merge_split_identities(store: TableStore, clientes: DataFrame, as_of: dt.date) -> DataFrame:
    """Give each person one userid in all published tables; returns ``(userid, merged_userid)`` of those replaced now.

    Of the userids whose records share a valid CPF, directly or through others, the smallest stays.  The list of
    replaced userids is saved first and the registry last, so a run that stopped midway starts over with the same list;
    readers of snapshots switch once all tables are done.  A second run finds nothing to replace.
    """
    replaced = materialize(identity.replaced_userids(clientes, store.read(REGISTRY_TABLE)), "replaced-userids")
    if replaced.isEmpty():
        return replaced
    known = replaced
    if store.exists(REPLACED_TABLE):
        earlier = store.read(REPLACED_TABLE).join(replaced.select("userid"), "userid", "left_anti")
        known = identity.follow_replacements(earlier, replaced, "merged_userid").unionByName(replaced)
    store.publish(REPLACED_TABLE, known)
    versions = {}
    for name in [*(t for t in MART_TABLES if t != REGISTRY_TABLE and store.exists(t)), REGISTRY_TABLE]:
        rows = identity.follow_replacements(store.read(name), replaced)
        if name == "d_clientes":
            rows = keep_first(rows, ["userid"], PROFILE_ORDER)
        versions[name] = store.publish(name, rows)
    Snapshots(store).publish(versions, str(as_of))
    return replaced


def erased_pairs(store: TableStore) -> DataFrame | None:
    return store.read(ERASED_TABLE) if store.exists(ERASED_TABLE) else None


def without_users(rows: DataFrame, users: DataFrame | None) -> DataFrame:
    """``rows`` without those of the given userids."""
    if users is None:
        return rows
    return rows.join(users.select("userid").distinct(), "userid", "left_anti").select(*rows.columns)


def declined_terms(signups: DataFrame) -> DataFrame:
    """Userids whose latest answer declines the terms; of answers given at one time a refusal counts."""
    answers = signups.where(F.col("cadastro").isNotNull() & F.col("aceite_termos").isNotNull())
    latest = answers.groupBy("userid").agg(F.max_by("aceite_termos", F.struct("cadastro", ~F.col("aceite_termos"))).alias("accepts"))
    return latest.where(~F.col("accepts")).select("userid")


def erase_customers(store: TableStore, as_of: dt.date) -> DataFrame:
    """Take customers who decline the terms out of all mart tables; ``(table_name, rows_removed, rows_left)``.

    Their ids are listed first and the registry is published last, so a run that stopped midway can be repeated.
    Snapshots that still hold the customers are retired at once, except those being read; their files go as
    ``Snapshots.clean_up`` says.
    """
    erased = materialize(declined_terms(store.read("f_cadastros")), "erased")
    pairs = store.read(REGISTRY_TABLE).join(erased, "userid", "left_semi").select("id", "userid")
    if store.exists(ERASED_TABLE):
        pairs = store.read(ERASED_TABLE).unionByName(pairs).distinct()
    store.publish(ERASED_TABLE, pairs)
    counts, versions = {}, {}
    for name in [*(t for t in MART_TABLES if t != REGISTRY_TABLE), REGISTRY_TABLE]:
        rows = store.read(name)
        before = rows.count()
        versions[name] = store.publish(name, without_users(rows, erased))
        left = store.read(name).count()
        counts[name] = (name, before - left, left)
    Snapshots(store).publish(versions, str(as_of))
    Snapshots(store).clean_up(keep=1)
    return store.spark.createDataFrame([counts[t] for t in MART_TABLES], "table_name string, rows_removed bigint, rows_left bigint")


def published_counts(spark: SparkSession, mart_root: str) -> DataFrame:
    store = TableStore(spark, mart_root)
    rows = [(name, store.read(name).count()) for name in MART_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows drawn uniformly without replacement, repeatable for a seed.

    Equal rows are counted and numbered, so a row's seeded hash depends on the
    table's contents alone, however its files are split; the ``n`` smallest
    hashes are kept with a top-k that never holds more than ``n`` rows per task.
    """
    numbered = df.groupBy(*df.columns).agg(F.count("*").alias("__n")).withColumn(
        "__i", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    key = F.xxhash64(F.lit(seed), *df.columns, "__i")
    return numbered.withColumn("__k", key).orderBy("__k", *df.columns).limit(n).select(*df.columns)


def sampled_inputs(inputs: dict[str, DataFrame], n: int, seed: int) -> tuple[dict[str, DataFrame], list[tuple]]:
    """Samples of the four sampled staging tables, plus (table, eligible, sampled) counts."""
    eligible = {
        "stg_clientes": inputs["stg_clientes"],
        "stg_transacoes": facts.purchases_since(inputs["stg_transacoes"]),
        "stg_interesses": inputs["stg_interesses"],
        "stg_cadastros": inputs["stg_cadastros"],
    }
    out = dict(inputs)
    counts = []
    for name, df in eligible.items():
        out[name] = materialize(sample_rows(df, n, seed), "sample")
        counts.append((name, df.count(), out[name].count()))
    return out, counts


def unmatched_fact_rows(inputs: dict[str, DataFrame], registry: DataFrame) -> dict[str, DataFrame]:
    """Per fact source, the rows dropped for lack of a registry entry, with their source key."""
    keyed = {
        "stg_transacoes": facts.purchases_since(inputs["stg_transacoes"]).withColumn("source_key", F.col("id")),
        "stg_interesses": inputs["stg_interesses"].withColumn("source_key", F.col("id")),
        "stg_cadastros": inputs["stg_cadastros"].withColumn("source_key", F.col("id")),
        "historico_acessos_individuais_wifi": inputs["historico_acessos_individuais_wifi"].withColumn(
            "source_key", namespace_id(F.col("id"), presets.WIFI_PREFIX)),
        "stg_agregacoes_acessos_individuais_wifi": inputs["stg_agregacoes_acessos_individuais_wifi"].withColumn(
            "source_key", namespace_id(F.col("id"), presets.WIFI_PREFIX)),
    }
    return {name: unmatched(df, registry, "source_key") for name, df in keyed.items()}


def quarantine(spark: SparkSession, inputs: dict[str, DataFrame], registry: DataFrame, root: str) -> DataFrame:
    """Write the dropped rows to side tables and summarise them per table and source key."""
    store = TableStore(spark, root)
    summaries = []
    for name, rows in unmatched_fact_rows(inputs, registry).items():
        side = f"quarantine_{name}"
        store.publish(side, rows, keep_definition=False)
        summaries.append(store.read(side).groupBy(F.lit(name).alias("table_name"), "source_key")
                         .agg(F.count("*").alias("dropped_rows")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row, null and exact distinct counts of every column, in one aggregation pass."""
    aggs = [F.count("*").alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(c)).alias(f"__n{i}"), F.countDistinct(F.col(c)).alias(f"__d{i}")]
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("non_null"),
                                           F.col(f"__d{i}").alias("distinct_values"))
                                  for i, c in enumerate(df.columns)])).alias("s")
    return one.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"), stacked).select(
        "table_name", "s.column_name", "rows", (F.col("rows") - F.col("s.non_null")).alias("nulls"),
        "s.distinct_values")


def profile_staging(inputs: dict[str, DataFrame], tables=STAGING_TABLES) -> DataFrame:
    parts = [profile_table(name, inputs[name]) for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Survivor of an increment: latest load, then earliest purchase, then the
# smallest remaining output columns.
INCREMENT_ORDER = [("carregado_em", False)] + facts.FACT_ORDER


def incremental_merge(target: DataFrame, transacoes_increment: DataFrame, contratos: DataFrame,
                      registry: DataFrame) -> DataFrame:
    """Upsert an increment of raw purchases into a published fact table by transaction id."""
    cols = ["transacaoid", "id", "loja", "data", "origem", "valor", "empreendimento", "contrato",
            "campanhaid", "carregado_em"]
    from vitrine.operators.contracts import enrich_contracts
    from vitrine.operators.rekey import rekey
    from vitrine.operators.survivors import keep_first
    rows = enrich_contracts(rekey(facts.purchases_since(transacoes_increment).select(*cols), registry), contratos)
    latest = facts.with_value_bands(keep_first(rows, ["transacaoid"], INCREMENT_ORDER)).select(*facts.FACT_COLUMNS)
    kept = target.join(latest.select("transacaoid"), target["transacaoid"].eqNullSafe(latest["transacaoid"]),
                       "left_anti")
    return kept.unionByName(latest)


def upsert_dimension(published: DataFrame, fresh: DataFrame, key: str = "userid",
                     updated: str = "atualizado") -> DataFrame:
    """Merge fresh profiles into a published dimension: per key the newer update wins.

    On equal update times, and when the published side has no update time,
    the fresh profile wins.
    """
    from vitrine.operators.survivors import keep_first
    both = published.withColumn("__fresh", F.lit(0)).unionByName(fresh.withColumn("__fresh", F.lit(1)))
    return keep_first(both, [key], [(updated, False), ("__fresh", False)]).drop("__fresh")


RELOAD_MART_TABLE_SQL = """
SELECT id, cadastro, empreendimento, canal, aceite_termos FROM stg_cadastros
"""

QUARANTINE_UNMATCHED_FACTS_SQL = """
WITH k AS (
  SELECT 'stg_transacoes' AS table_name, id AS source_key FROM stg_transacoes
  WHERE data >= TIMESTAMP '2017-01-01 00:00:00'
  UNION ALL SELECT 'stg_interesses', id FROM stg_interesses
  UNION ALL SELECT 'stg_cadastros', id FROM stg_cadastros
  UNION ALL SELECT 'historico_acessos_individuais_wifi', 'WIFI-' || CAST(id AS VARCHAR)
  FROM historico_acessos_individuais_wifi
  UNION ALL SELECT 'stg_agregacoes_acessos_individuais_wifi', 'WIFI-' || CAST(id AS VARCHAR)
  FROM stg_agregacoes_acessos_individuais_wifi)
SELECT table_name, source_key, count(*) AS dropped_rows FROM k
WHERE source_key IS NULL OR source_key NOT IN (SELECT id FROM d_userid)
GROUP BY table_name, source_key
"""

# Columns of the staging tables, in table order, for the profile statement.
PROFILED_COLUMNS = {
    "stg_clientes": ["id", "cpf", "nome", "nascimento", "genero", "email", "telefone", "cep", "atualizado"],
    "stg_transacoes": ["transacaoid", "id", "loja", "origem", "empreendimento", "contrato", "campanhaid", "data",
                       "valor", "carregado_em"],
    "d_contratos": ["ue", "contrato", "rede", "categoria", "ramo"],
    "stg_interesses": ["id", "marca", "origem", "registrado_em"],
    "stg_cadastros": ["id", "cadastro", "empreendimento", "canal", "aceite_termos"],
    "historico_acessos_individuais_wifi": ["id", "empreendimento", "started", "closed"],
    "stg_agregacoes_acessos_individuais_wifi": ["id", "empreendimento", "dia_favorito", "ultima_visita", "visitas",
                                                "visitas_l30", "visitas_l365", "tempo_medio_conexao_minutos",
                                                "cliente_lojista"],
}

PROFILE_STAGING_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
    f"count(*) - count({col}) AS nulls, count(DISTINCT {col}) AS distinct_values FROM {table}"
    for table, cols in PROFILED_COLUMNS.items() for col in cols)


def _incremental_merge_sql() -> str:
    from vitrine.plans.facts import TRANSACTION_FACT_SQL
    target = TRANSACTION_FACT_SQL.replace(
        "FROM stg_transacoes t", "FROM (SELECT * FROM stg_transacoes WHERE carregado_em < TIMESTAMP '2026-06-01') t")
    return f"""
WITH target AS ({target}),
inc AS (
  SELECT t.transacaoid, r.userid, t.loja, t.data, t.origem, t.valor, t.empreendimento, t.contrato,
         t.campanhaid, c.rede, c.categoria, c.ramo, t.carregado_em
  FROM stg_transacoes t
  JOIN d_userid r ON t.id = r.id
  LEFT JOIN d_contratos c
    ON t.empreendimento IS NOT DISTINCT FROM c.ue AND t.contrato IS NOT DISTINCT FROM c.contrato
  WHERE t.data >= TIMESTAMP '2017-01-01 00:00:00' AND t.carregado_em >= TIMESTAMP '2026-06-01'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transacaoid
      ORDER BY carregado_em DESC NULLS LAST, data, userid, loja, origem, valor, empreendimento, contrato,
               campanhaid, rede, categoria, ramo) AS rn
    FROM inc) WHERE rn = 1),
banded AS (
  SELECT transacaoid, userid, loja, data, origem, valor,
         CASE WHEN valor IS NULL THEN 'desconhecido' WHEN valor < 100 THEN '< R$100'
              WHEN valor <= 300 THEN 'R$101 a R$300' WHEN valor <= 500 THEN 'R$301 a R$500'
              WHEN valor <= 750 THEN 'R$501 a R$750' WHEN valor <= 1000 THEN 'R$751 a R$1000'
              ELSE 'R$1000+' END AS faixa_valor,
         CAST(CASE WHEN valor IS NULL THEN 0 WHEN valor < 100 THEN 1 WHEN valor <= 300 THEN 2
              WHEN valor <= 500 THEN 3 WHEN valor <= 750 THEN 4 WHEN valor <= 1000 THEN 5
              ELSE 6 END AS INTEGER) AS ordem_faixa_valor,
         empreendimento, contrato, campanhaid, rede, categoria, ramo
  FROM latest)
SELECT * FROM target
WHERE NOT EXISTS (SELECT 1 FROM banded b WHERE b.transacaoid IS NOT DISTINCT FROM target.transacaoid)
UNION ALL
SELECT * FROM banded
"""


INCREMENTAL_TRANSACTION_MERGE_SQL = _incremental_merge_sql()


def import_registry(store: TableStore, path: str) -> DataFrame:
    """Take over userids that another program kept as one JSON object of id to userid; returns the registry.

    Ids that the store's registry already holds keep their userid.  A missing file adds nothing; a damaged one raises
    and leaves the registry as it was.  Importing a file again publishes nothing.
    """
    before = previous_registry(store, None)
    if fs.exists(store.spark, path):
        pairs = read_members(store.spark, path).select(F.col("name").alias("id"), F.col("value").alias("userid"))
        new_pairs = materialize(pairs.join(before, "id", "left_anti"), "imported-pairs")
        if not store.exists(REGISTRY_TABLE) or not new_pairs.isEmpty():
            store.publish(REGISTRY_TABLE, before.unionByName(new_pairs), keep_definition=False)
    return previous_registry(store, None)
