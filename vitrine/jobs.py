"""Runnable jobs: each reads the staging tables under a folder and returns a DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one
``<table>.parquet`` per staging input (see ``vitrine.sources.tables``).  Jobs
that publish tables write under a new run folder inside the cluster's shared
checkpoint folder unless a destination is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.dates import timestamp_literal
from vitrine.plans import customers, facts
from vitrine.sources.tables import Staging

# Reference date of age bands in reports whose output must be repeatable.
AGE_AS_OF = dt.date(2027, 1, 1)
# Customer records updated from this instant on are merged into the profiles of the older ones.
UPDATES_SINCE = dt.datetime(2026, 1, 1)


def _staging(spark: SparkSession, base_dir: str) -> Staging:
    return Staging(spark, base_dir)


def _publish(spark: SparkSession, table: str, df: DataFrame, destination: str | None) -> DataFrame:
    """Publish ``df`` as ``table`` by full reload under ``destination`` and read it back."""
    from vitrine.session import ensure_checkpoint_dir, run_folder
    from vitrine.sources.store import TableStore
    ensure_checkpoint_dir(spark)
    store = TableStore(spark, destination or run_folder(spark, "mart"))
    store.publish(table, df)
    return store.read(table)


def transaction_fact(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish f_transacoes (recent purchases, re-keyed, enriched, deduplicated, banded)."""
    s = _staging(spark, base_dir)
    fact = facts.transaction_fact(s.read("stg_transacoes"), s.read("d_contratos"), s.read("d_userid"))
    return _publish(spark, "f_transacoes", fact, destination)


def dedupe_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.dedupe_transactions(_staging(spark, base_dir).read("stg_transacoes"))


def value_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.value_bands(_staging(spark, base_dir).read("stg_transacoes"))


def enrich_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    t = s.read("stg_transacoes").select("transacaoid", "id", "empreendimento", "contrato")
    from vitrine.operators.contracts import enrich_contracts as enrich
    return enrich(t, s.read("d_contratos"))


def interest_dimension(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish d_interesses (brand interests re-keyed to userids)."""
    s = _staging(spark, base_dir)
    return _publish(spark, "d_interesses", facts.interest_dimension(s.read("stg_interesses"), s.read("d_userid")),
                    destination)


def signup_fact(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish f_cadastros (sign-ups re-keyed, all other columns passed through)."""
    s = _staging(spark, base_dir)
    return _publish(spark, "f_cadastros", facts.signup_fact(s.read("stg_cadastros"), s.read("d_userid")),
                    destination)


def first_signup_date(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    return facts.first_signup_date(s.read("stg_cadastros"), s.read("d_userid"))


def wifi_session_fact(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish f_historico_acessos_individuais_wifi (sessions re-keyed through WIFI-<id>)."""
    s = _staging(spark, base_dir)
    out = facts.wifi_session_fact(s.read("historico_acessos_individuais_wifi"), s.read("d_userid"))
    return _publish(spark, "f_historico_acessos_individuais_wifi", out, destination)


def wifi_behavior_dimension(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish d_comportamento_wifi (upstream visit metrics re-keyed, not re-aggregated)."""
    s = _staging(spark, base_dir)
    out = facts.wifi_behavior_dimension(s.read("stg_agregacoes_acessos_individuais_wifi"), s.read("d_userid"))
    return _publish(spark, "d_comportamento_wifi", out, destination)


def fill_cpf(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.fill_cpf(customers.customers_only(_staging(spark, base_dir).read("stg_clientes")))


def fill_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.fill_attributes(customers.customers_only(_staging(spark, base_dir).read("stg_clientes")))


def candidate_user_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.candidate_user_ids(_staging(spark, base_dir).read("stg_clientes"))


def assign_user_ids(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Extend the registry and save it as a new snapshot (upsert of new ids); returns the snapshot.

    The previous registry is the store's current snapshot when ``destination``
    already holds one, else the ``d_userid`` table of ``base_dir``.
    """
    from vitrine.operators.registry import upsert
    from vitrine.plans import mart
    from vitrine.sources.store import TableStore
    root = _destination(spark, "registry", destination)
    store = TableStore(spark, root)
    s = _staging(spark, base_dir)
    before = mart.previous_registry(store, s.read("d_userid"))
    extended = customers.assign_user_ids(s.read("stg_clientes"), before)
    new_pairs = extended.join(before.select("id"), "id", "left_anti")
    store.publish(mart.REGISTRY_TABLE, upsert(before, new_pairs, ["id"]), keep_definition=False)
    return store.read(mart.REGISTRY_TABLE)


def attach_user_id(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.operators.rekey import attach_user_id as attach
    s = _staging(spark, base_dir)
    return attach(customers.customers_only(s.read("stg_clientes")), s.read("d_userid"))


def find_unregistered(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    from vitrine.operators.rekey import unmatched
    s = _staging(spark, base_dir)
    return unmatched(s.read("stg_clientes").select("id"), s.read("d_userid")).groupBy("id").agg(
        F.count("*").alias("records"))


def latest_customer_record(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.operators.rekey import attach_user_id as attach
    s = _staging(spark, base_dir)
    rows = attach(customers.customers_only(s.read("stg_clientes")), s.read("d_userid"))
    latest = customers.latest_per_user(rows)
    return latest.select("userid", *customers.CUSTOMER_COLUMNS)


def resolve_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staging(spark, base_dir)
    rows = s.read("stg_clientes").select("id", "nome", "genero")
    return customers.resolve_gender(rows, s.read("lexico_nomes")).select("id", "nome", "genero", "genero_final")


def repair_email_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    from vitrine.functions.email import repair_email
    c = _staging(spark, base_dir).read("stg_clientes")
    return c.select("id", "email", repair_email(F.col("email")).alias("email_corrigido"))


def normalize_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.sql import functions as F
    from vitrine.functions.phone import normalize_phone
    c = _staging(spark, base_dir).read("stg_clientes")
    return c.select("id", "telefone", normalize_phone(F.col("telefone")).alias("telefone_e164"))


def age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.age_bands(_staging(spark, base_dir).read("stg_clientes"), AGE_AS_OF)


def customer_dimension(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The cleaned customer dimension over the registry extended in this run."""
    from vitrine.session import ensure_checkpoint_dir, materialize
    ensure_checkpoint_dir(spark)
    s = _staging(spark, base_dir)
    clientes = s.read("stg_clientes")
    filled = materialize(customers.cpf_filled_records(clientes), "clientes-cpf")
    registry = materialize(customers.assign_user_ids(clientes, s.read("d_userid"), filled), "registry")
    return customers.customer_dimension(clientes, registry, s.read("lexico_nomes"), as_of or AGE_AS_OF, filled)


def publish_customers(spark: SparkSession, base_dir: str, destination: str | None = None,
                      as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Save the extended registry, then publish d_clientes by full reload from it."""
    from vitrine.sources.store import TableStore
    store = TableStore(spark, _destination(spark, "customers", destination))
    s = _staging(spark, base_dir)
    return _publish_profiles(store, s.read("stg_clientes"), s.read("d_userid"), s.read("lexico_nomes"), as_of)


def _publish_profiles(store, clientes: DataFrame, seed: DataFrame, lexicon: DataFrame, as_of: dt.date,
                      merge: bool = False) -> DataFrame:
    """Extend the store's registry (at first ``seed``) by ``clientes`` and reload or merge their profiles."""
    from vitrine.plans import mart
    from vitrine.session import materialize
    filled = materialize(customers.cpf_filled_records(clientes), "clientes-cpf")
    extended = customers.assign_user_ids(clientes, mart.previous_registry(store, seed), filled)
    store.publish(mart.REGISTRY_TABLE, extended, keep_definition=False)
    profiles = customers.customer_dimension(clientes, store.read(mart.REGISTRY_TABLE), lexicon, as_of, filled)
    store.publish("d_clientes", mart.upsert_dimension(store.read("d_clientes"), profiles) if merge else profiles)
    return store.read("d_clientes")


def merge_customer_updates(spark: SparkSession, base_dir: str, destination: str | None = None,
                           since: dt.datetime = UPDATES_SINCE, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Publish profiles of the records before ``since``, then merge those built from newer records alone."""
    from pyspark.sql import functions as F
    from vitrine.sources.store import TableStore
    store = TableStore(spark, _destination(spark, "customers", destination))
    s = _staging(spark, base_dir)
    clientes, seed, lexicon = s.read("stg_clientes"), s.read("d_userid"), s.read("lexico_nomes")
    newer = F.coalesce(F.col("atualizado") >= timestamp_literal(since), F.lit(False))
    _publish_profiles(store, clientes.where(~newer), seed, lexicon, as_of)
    return _publish_profiles(store, clientes.where(newer), seed, lexicon, as_of, merge=True)


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of every customer's details over time."""
    s = _staging(spark, base_dir)
    return customers.profile_history(s.read("stg_clientes"), s.read("d_userid"))


def clean_brand_names(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import brands
    return brands.clean_brand_names(_staging(spark, base_dir).read("stg_interesses"))


def distinct_first_seen_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import brands
    return brands.distinct_first_seen_brands(_staging(spark, base_dir).read("stg_interesses"))


def fuzzy_best_match(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import brands
    return brands.fuzzy_best_match(_staging(spark, base_dir).read("stg_interesses"))


def brand_merge_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import brands
    return brands.brand_merge_depth(_staging(spark, base_dir).read("stg_interesses"))


def canonicalize_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import brands
    return brands.canonicalize_brands(_staging(spark, base_dir).read("stg_interesses")).select(
        "id", "marca_original", "marca")


def brand_interest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import brands
    s = _staging(spark, base_dir)
    return brands.brand_interest_counts(s.read("stg_interesses"), s.read("d_userid"))


def approx_top_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import brands
    return brands.top_brands(_staging(spark, base_dir).read("stg_interesses"))


# Reference dates of the customer and Wi-Fi reports.
RFM_AS_OF = dt.date(2026, 12, 2)
WIFI_AS_OF = dt.datetime(2026, 12, 2, 0, 0, 0)


def _fact(s: Staging) -> DataFrame:
    return facts.transaction_fact(s.read("stg_transacoes"), s.read("d_contratos"), s.read("d_userid"))


def spend_by_value_band(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.spend_by_value_band(_fact(_staging(spark, base_dir)))


def monthly_spend_by_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.monthly_spend_by_chain(_fact(_staging(spark, base_dir)))


def store_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.store_daily_sales(_fact(_staging(spark, base_dir)))


def top_customers_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.top_customers_by_spend(_fact(_staging(spark, base_dir)))


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.customer_rfm_scores(_fact(_staging(spark, base_dir)), RFM_AS_OF)


def chain_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.chain_affinity(_fact(_staging(spark, base_dir)))


def reconcile_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    s = _staging(spark, base_dir)
    return reports.reconcile_purchases(s.read("stg_transacoes"), _fact(s), s.read("d_userid"))


def customer_360(spark: SparkSession, base_dir: str, destination: str | None = None, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """One wide row per customer of the newest mart snapshot at ``destination``; without one, the mart is refreshed first."""
    from vitrine.operators.rekey import rekey
    from vitrine.plans import brands, mart, overview
    from vitrine.sources.snapshots import Snapshots
    from vitrine.sources.store import TableStore
    store, inputs = TableStore(spark, _destination(spark, "mart", destination)), _inputs(spark, base_dir)
    snapshots = Snapshots(store)
    if not snapshots.names():
        mart.refresh(spark, inputs, store.root, as_of)
    table = lambda name: snapshots.read(snapshots.names()[-1], name)
    interests = rekey(brands.canonicalize_brands(inputs["stg_interesses"]), table("d_userid"))
    return overview.customer_360(table("d_clientes"), table("f_cadastros"), table("f_transacoes"),
                                 table("f_historico_acessos_individuais_wifi"), interests)


def campaign_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.campaign_performance(_fact(_staging(spark, base_dir)))


def signup_to_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    s = _staging(spark, base_dir)
    return reports.signup_to_first_purchase(facts.signup_fact(s.read("stg_cadastros"), s.read("d_userid")), _fact(s))


def signup_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    s = _staging(spark, base_dir)
    return reports.signup_cohort_retention(facts.signup_fact(s.read("stg_cadastros"), s.read("d_userid")), _fact(s))


def cross_channel_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    s = _staging(spark, base_dir)
    sessions = facts.wifi_session_fact(s.read("historico_acessos_individuais_wifi"), s.read("d_userid"))
    return reports.cross_channel_customers(_fact(s), sessions)


def wifi_visit_to_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    s = _staging(spark, base_dir)
    sessions = facts.wifi_session_fact(s.read("historico_acessos_individuais_wifi"), s.read("d_userid"))
    return reports.wifi_visit_to_purchase(_fact(s), sessions)


def duplicate_identity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    s = _staging(spark, base_dir)
    return reports.duplicate_identity_report(s.read("stg_clientes"), s.read("d_userid"))


def records_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.records_per_user(_staging(spark, base_dir).read("d_userid"))


def email_domain_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.email_domain_summary(_staging(spark, base_dir).read("stg_clientes"))


def contract_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.contract_key_conflicts(_staging(spark, base_dir).read("d_contratos"))


def wifi_visit_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.wifi_visit_metrics(_staging(spark, base_dir).read("historico_acessos_individuais_wifi"), WIFI_AS_OF)


def wifi_occupancy_15min(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.wifi_occupancy_15min(_staging(spark, base_dir).read("historico_acessos_individuais_wifi"))


def wifi_dwell_by_venue_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.wifi_dwell_by_venue_hour(_staging(spark, base_dir).read("historico_acessos_individuais_wifi"))


def approx_distinct_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.approx_distinct_visitors(_staging(spark, base_dir).read("historico_acessos_individuais_wifi"))


def approx_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import reports
    return reports.approx_spend_quantiles(_fact(_staging(spark, base_dir)))


ALL_INPUTS = ["stg_clientes", "stg_transacoes", "d_contratos", "stg_interesses", "stg_cadastros",
              "historico_acessos_individuais_wifi", "stg_agregacoes_acessos_individuais_wifi",
              "d_userid", "lexico_nomes"]
# Transactions loaded from this instant on form the increment of an incremental merge.
INCREMENT_FROM = dt.datetime(2026, 6, 1, 0, 0, 0)
# Profiles updated before this instant form the already-published dimension of an upsert.
PUBLISHED_BEFORE = dt.datetime(2025, 1, 1, 0, 0, 0)
SAMPLE_SEED = 20_240_101


def _inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    s = _staging(spark, base_dir)
    return {name: s.read(name) for name in ALL_INPUTS}


def _destination(spark: SparkSession, label: str, destination: str | None) -> str:
    from vitrine.session import ensure_checkpoint_dir, run_folder
    ensure_checkpoint_dir(spark)
    return destination or run_folder(spark, label)


def refresh_mart(spark: SparkSession, base_dir: str, destination: str | None = None,
                 as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Full refresh into ``destination``, with ages at ``as_of``; one row per published table."""
    from vitrine.plans import mart
    root = _destination(spark, "mart", destination)
    names = mart.refresh(spark, _inputs(spark, base_dir), root, as_of)
    return spark.createDataFrame([(n,) for n in names], "table_name string")


class StopAfter:
    """Stops a refresh (by raising) once a given number of tables were published."""

    def __init__(self, writes: int):
        import threading
        self.writes = writes
        self.seen: list[str] = []
        self._lock = threading.Lock()

    def __call__(self, table: str) -> None:
        with self._lock:
            self.seen.append(table)
            if len(self.seen) >= self.writes:
                raise InterruptedError(f"refresh stopped after publishing {self.seen}")


def restart_refresh(spark: SparkSession, base_dir: str, destination: str | None = None,
                    stop_after: int = 3) -> DataFrame:
    """Resume a stopped refresh in ``destination`` and report the published row counts.

    Without a destination there is nothing to resume, so a refresh into a new mart is first stopped after
    ``stop_after`` writes.
    """
    from vitrine.plans import mart
    root = _destination(spark, "mart", destination)
    inputs = _inputs(spark, base_dir)
    if destination is None:
        try:
            mart.refresh(spark, inputs, root, AGE_AS_OF, on_published=StopAfter(stop_after))
        except InterruptedError:
            pass
    mart.refresh(spark, inputs, root, AGE_AS_OF)
    return mart.published_counts(spark, root)


def reload_mart_table(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish sign-ups twice by full reload into one table and read it back."""
    from vitrine.sources.store import TableStore
    root = _destination(spark, "reload", destination)
    store = TableStore(spark, root)
    rows = _staging(spark, base_dir).read("stg_cadastros")
    store.publish("f_cadastros_raw", rows)
    store.publish("f_cadastros_raw", rows)
    return store.read("f_cadastros_raw")


def merge_split_identities(spark: SparkSession, base_dir: str, destination: str | None = None,
                           as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Merge userids of one person in the registry and all mart tables; every registered id with its old and new userid.

    Without a mart at ``destination``, one is first published there for the registry as it is.
    """
    from pyspark.sql import functions as F
    from vitrine.plans import mart
    from vitrine.sources.store import TableStore
    store = TableStore(spark, _destination(spark, "mart", destination))
    inputs = _inputs(spark, base_dir)
    if not store.exists(mart.REGISTRY_TABLE):
        mart.publish_from_registry(store, inputs, as_of)
    before = store.read(mart.REGISTRY_TABLE)
    replaced = mart.merge_split_identities(store, inputs["stg_clientes"], as_of)
    return before.join(replaced, "userid", "left").select(
        "id", "userid", F.coalesce("merged_userid", "userid").alias("merged_userid"))


def erase_customers(spark: SparkSession, base_dir: str, destination: str | None = None, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Refresh the mart, then erase the customers whose latest answer declines the terms; rows removed and left per table."""
    from vitrine.plans import mart
    from vitrine.sources.store import TableStore
    root = _destination(spark, "mart", destination)
    mart.refresh(spark, _inputs(spark, base_dir), root, as_of)
    return mart.erase_customers(TableStore(spark, root), as_of)


def sampled_test_refresh(spark: SparkSession, base_dir: str, destination: str | None = None,
                         n: int | None = None, seed: int = SAMPLE_SEED) -> DataFrame:
    """Refresh on random samples into a separate mart and registry; report sample sizes."""
    from vitrine import presets
    from vitrine.plans import mart
    root = _destination(spark, "test-mart", destination)
    samples, counts = mart.sampled_inputs(_inputs(spark, base_dir), n or presets.TEST_SAMPLE_ROWS, seed)
    mart.refresh(spark, samples, root, AGE_AS_OF)
    return spark.createDataFrame(counts, "table_name string, eligible bigint, sampled bigint")


def quarantine_unmatched_facts(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    from vitrine.plans import mart
    root = _destination(spark, "quarantine", destination)
    inputs = _inputs(spark, base_dir)
    return mart.quarantine(spark, inputs, inputs["d_userid"], root)


def profile_staging_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import mart
    return mart.profile_staging(_inputs(spark, base_dir))


def incremental_transaction_merge(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish the fact of earlier loads, then upsert the later loads into it atomically."""
    from pyspark.sql import functions as F
    from vitrine.plans import mart
    from vitrine.sources.store import TableStore
    root = _destination(spark, "merge", destination)
    store = TableStore(spark, root)
    s = _staging(spark, base_dir)
    raw, contratos, registry = s.read("stg_transacoes"), s.read("d_contratos"), s.read("d_userid")
    before = raw.where(F.col("carregado_em") < timestamp_literal(INCREMENT_FROM))
    increment = raw.where(F.col("carregado_em") >= timestamp_literal(INCREMENT_FROM))
    store.publish("f_transacoes", facts.transaction_fact(before, contratos, registry))
    merged = mart.incremental_merge(store.read("f_transacoes"), increment, contratos, registry)
    store.publish("f_transacoes", merged)
    return store.read("f_transacoes")


def customer_dimension_upsert(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Publish the dimension of older records, then merge the full rebuild into it by userid."""
    from pyspark.sql import functions as F
    from vitrine.plans import mart
    from vitrine.sources.store import TableStore
    root = _destination(spark, "dimension", destination)
    store = TableStore(spark, root)
    s = _staging(spark, base_dir)
    clientes, lexicon = s.read("stg_clientes"), s.read("lexico_nomes")
    registry = customers.assign_user_ids(clientes, s.read("d_userid"))
    store.publish("d_userid", registry, keep_definition=False)
    registry = store.read("d_userid")
    older = clientes.where(F.col("atualizado") < timestamp_literal(PUBLISHED_BEFORE))
    store.publish("d_clientes", customers.customer_dimension(older, registry, lexicon, AGE_AS_OF))
    fresh = customers.customer_dimension(clientes, registry, lexicon, AGE_AS_OF)
    store.publish("d_clientes", mart.upsert_dimension(store.read("d_clientes"), fresh))
    return store.read("d_clientes")


def _run_stream(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_transaction_fact(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    """Append the first arrival of each transaction to the published fact, then read it."""
    from vitrine.streaming.purchases import FirstArrivalSink, purchases_stream
    from vitrine.streaming.sinks import stream_source
    root = _destination(spark, "stream-fact", destination)
    s = _staging(spark, base_dir)
    out = purchases_stream(stream_source(spark, base_dir, "stg_transacoes"), s.read("d_contratos"),
                           s.read("d_userid"))
    sink = FirstArrivalSink(spark, root, state_root=f"{root}/_checkpoint/dedupe")
    _run_stream(out.writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.read()


def stream_venue_sales_hourly(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    from vitrine.streaming.purchases import venue_sales_hourly_stream
    from vitrine.streaming.sinks import UpsertSink, stream_source
    root = _destination(spark, "stream-hourly", destination)
    sink = UpsertSink(spark, root, "venue_sales_hourly", ["empreendimento", "window_start"])
    out = venue_sales_hourly_stream(stream_source(spark, base_dir, "stg_transacoes"))
    _run_stream(out.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    return sink.read()


def stream_late_arrivals(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    from vitrine.streaming.purchases import late_arrivals_stream
    from vitrine.streaming.sinks import UpsertSink, stream_source
    root = _destination(spark, "stream-late", destination)
    sink = UpsertSink(spark, root, "late_arrivals", ["load_day"])
    out = late_arrivals_stream(stream_source(spark, base_dir, "stg_transacoes"))
    _run_stream(out.writeStream.outputMode("update").foreachBatch(sink), f"{root}/_checkpoint")
    return sink.read()


def stream_wifi_visits(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    from vitrine.streaming.sinks import stream_source
    from vitrine.streaming.wifi import VisitSink, connections
    root = _destination(spark, "stream-visits", destination)
    sink = VisitSink(spark, root)
    out = connections(stream_source(spark, base_dir, "historico_acessos_individuais_wifi"))
    _run_stream(out.writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.read()


def stream_new_user_registration(spark: SparkSession, base_dir: str, destination: str | None = None) -> DataFrame:
    from vitrine.streaming.registration import RegistrationSink
    from vitrine.streaming.sinks import stream_source
    root = _destination(spark, "stream-registry", destination)
    sink = RegistrationSink(spark, root, _staging(spark, base_dir).read("d_userid"))
    out = stream_source(spark, base_dir, "stg_clientes")
    _run_stream(out.writeStream.foreachBatch(sink), f"{root}/_checkpoint")
    return sink.registry()


def register_arrivals(spark: SparkSession, base_dir: str, destination: str, initial: DataFrame) -> DataFrame:
    """Register the customer records that were added to ``<base_dir>/stg_clientes.parquet`` since the last call.

    Loads are added to that folder in the order of their records.  ``destination`` keeps the stream's progress and
    what it registered; ``initial`` is the registry from before the stream.  Returns the registry.
    """
    from vitrine.streaming.arrivals import ArrivalRegistry
    path = f"{base_dir.rstrip('/')}/stg_clientes.parquet"
    sink = ArrivalRegistry(spark, destination, initial)
    arrived = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    _run_stream(arrived.writeStream.foreachBatch(sink), f"{destination}/_checkpoint")
    return sink.registry()


def identity_components(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import identity
    return identity.identity_components(_staging(spark, base_dir).read("stg_clientes"))


def similar_customer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import identity
    return identity.similar_names(_staging(spark, base_dir).read("stg_clientes"))


CHURN_AS_OF = dt.datetime(2026, 6, 1, 0, 0, 0)


def gender_from_name_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import models
    predictions, _ = models.gender_from_name_model(_staging(spark, base_dir).read("stg_clientes"))
    return predictions


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import models
    return models.customer_segments(_fact(_staging(spark, base_dir)), RFM_AS_OF)


def churn_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import models
    scores, _ = models.churn_propensity(_fact(_staging(spark, base_dir)), CHURN_AS_OF)
    return scores


def brand_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five brands per user, trained without each user's latest declared brand."""
    import logging
    from vitrine.plans import brands, models
    from vitrine.session import materialize
    s = _staging(spark, base_dir)
    pairs = models.brand_interactions(brands.canonicalize_brands(s.read("stg_interesses")), s.read("d_userid"))
    train, held = models.split_last_interaction(materialize(pairs, "brand-pairs"))
    recs = materialize(models.recommend_brands(train), "brand-recommendations")
    logging.getLogger(__name__).info(
        "brand recommendations held-out hit rate %.4f, popularity baseline %.4f",
        models.hit_rate(recs, held), models.hit_rate(models.popularity_recommendations(train), held))
    return recs


def venue_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    from vitrine.plans import models
    return models.venue_sales_forecast(_fact(_staging(spark, base_dir)))


# First of the days held out to score the forecast.
FORECAST_FROM = dt.date(2026, 9, 2)


def venue_sales_forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast against actual spend on held-out days; logs the error beside that of a plain mean."""
    import logging
    from vitrine.plans import models
    from vitrine.session import materialize
    scored, errors = models.forecast_accuracy(materialize(_fact(_staging(spark, base_dir)), "sales"), FORECAST_FROM)
    logging.getLogger(__name__).info("venue forecast: %s", errors.first())
    return scored
