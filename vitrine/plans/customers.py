"""Customer identity and the customer dimension.

Pipeline: fill CPFs among records sharing email and name, fill the other
attributes among records sharing a CPF, keep identifiable records (email or
CPF), give unregistered ids a permanent userid, keep the newest record per
userid, then repair gender, email and phone, drop stale profiles and band
ages.  Everything is expressed with DataFrame operators: the two fills and the
survivor selection are the only shuffles besides the registry joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine import presets
from vitrine.functions.bands import age_band, age_years, parse_birth_date
from vitrine.functions.dates import timestamp_literal
from vitrine.functions.email import repair_email
from vitrine.functions.gender import first_name, lexicon_gender, override_gender, restrict_gender
from vitrine.functions.identity import hash_user_id, identity_key, match_key
from vitrine.functions.phone import normalize_phone
from vitrine.operators.fill import group_fill
from vitrine.operators.registry import extend_registry, new_registry_pairs
from vitrine.operators.rekey import attach_user_id
from vitrine.operators.survivors import keep_first
from vitrine.session import materialize

CUSTOMER_COLUMNS = ["id", "cpf", "nome", "nascimento", "genero", "email", "telefone", "cep",
                    "atualizado"]
ATTRIBUTE_COLUMNS = ["nome", "nascimento", "genero", "email", "telefone", "cep"]
# Record order of the fills and of the registry: oldest update first, nulls
# last, ties by id and then every other column.
RECORD_ORDER = [("atualizado", True), ("id", True), ("cpf", True), ("nome", True),
                ("nascimento", True), ("genero", True), ("email", True), ("telefone", True),
                ("cep", True)]
# Survivor order: newest update first (null loses), then greatest id, then
# the smallest remaining columns.
LATEST_ORDER = [("atualizado", False), ("id", False), ("cpf", True), ("nome", True),
                ("nascimento", True), ("genero", True), ("email", True), ("telefone", True),
                ("cep", True)]
DIMENSION_COLUMNS = ["userid", "cpf", "nome", "nascimento", "genero", "email", "telefone", "cep",
                     "faixa_etaria", "atualizado"]


def customers_only(df: DataFrame) -> DataFrame:
    return df.select(*CUSTOMER_COLUMNS)


def fill_cpf(clientes: DataFrame) -> DataFrame:
    """Fill missing CPFs among records with the same raw email+name."""
    return group_fill(clientes, match_key(F.col("email"), F.col("nome")), ["cpf"], RECORD_ORDER)


def fill_attributes(clientes: DataFrame) -> DataFrame:
    """Fill name, birth date, gender, email, phone and postcode among records sharing a CPF."""
    return group_fill(clientes, "cpf", ATTRIBUTE_COLUMNS, RECORD_ORDER)


def identifiable(df: DataFrame) -> DataFrame:
    """Records with an email or a CPF."""
    return df.where(F.col("email").isNotNull() | F.col("cpf").isNotNull())


def with_identity_key(df: DataFrame, match: Column | str = "match_key") -> DataFrame:
    m = F.col(match) if isinstance(match, str) else match
    return df.withColumn("identity_key", F.coalesce(F.col("cpf"), m, F.col("id")))


def candidate_user_ids(clientes: DataFrame) -> DataFrame:
    """The identity key and userid each raw record would receive, no fills applied."""
    key = identity_key(F.col("cpf"), F.col("email"), F.col("nome"), F.col("id"))
    return clientes.select("id", key.alias("identity_key"), hash_user_id(key).alias("userid"))


def cpf_filled_records(clientes: DataFrame) -> DataFrame:
    """Source records with their raw email+name key and the CPF filled through it.

    Both the registry and the dimension start from these records; a caller
    building both can materialise them once.
    """
    raw = customers_only(clientes).withColumn("match_key", match_key(F.col("email"), F.col("nome")))
    return fill_cpf(raw)


def assign_user_ids(clientes: DataFrame, registry: DataFrame, filled: DataFrame | None = None) -> DataFrame:
    """The registry extended with a userid for every new identifiable record.

    The email+name key is taken from the raw record, before any fill; the CPF
    after filling it among records that share that key.
    """
    return extend_registry(registry, new_user_ids(clientes, registry, filled))


def new_user_ids(clientes: DataFrame, registry: DataFrame, filled: DataFrame | None = None) -> DataFrame:
    """Only the entries that ``assign_user_ids`` adds to the registry."""
    filled = cpf_filled_records(clientes) if filled is None else filled
    records = with_identity_key(identifiable(filled))
    return new_registry_pairs(records, registry, RECORD_ORDER)


def latest_per_user(records_with_userid: DataFrame) -> DataFrame:
    """The newest record per userid."""
    return keep_first(records_with_userid.where(F.col("userid").isNotNull()), ["userid"], LATEST_ORDER)


def resolve_gender(df: DataFrame, lexicon: DataFrame, override_declared: bool = True) -> Column:
    """Final gender: override lists, declared value, first-name lexicon, else unknown.

    Returns the joined DataFrame with ``genero_final``.  With
    ``override_declared=False`` a declared MASCULINO/FEMININO is kept even when
    the name is on a list.
    """
    lex = lexicon.select(F.col("first_name").alias("__first_name"), lexicon_gender(F.col("gender")).alias("__lex_gender"))
    joined = df.join(lex, first_name(F.col("nome")) == F.col("__first_name"), "left")
    declared_or_guess = F.when(F.col("genero").isNull(), F.col("__lex_gender")).otherwise(F.col("genero"))
    if override_declared:
        final = override_gender(F.col("nome"), declared_or_guess)
    else:
        final = F.when(F.col("genero").isin(presets.MALE, presets.FEMALE), F.col("genero")).otherwise(
            override_gender(F.col("nome"), declared_or_guess))
    return joined.withColumn("genero_final", restrict_gender(final)).drop("__first_name", "__lex_gender")


def customer_dimension(clientes: DataFrame, registry: DataFrame, lexicon: DataFrame,
                       as_of: dt.date, filled: DataFrame | None = None) -> DataFrame:
    """One cleaned profile per userid; ``registry`` must already cover every identifiable id."""
    filled = materialize(cpf_filled_records(clientes), "clientes-cpf") if filled is None else filled
    records = identifiable(fill_attributes(filled).drop("match_key"))
    latest = latest_per_user(attach_user_id(records, registry))
    cleaned = (resolve_gender(latest, lexicon)
               .withColumn("genero", F.col("genero_final"))
               .withColumn("email", repair_email(F.col("email")))
               .withColumn("telefone", normalize_phone(F.col("telefone")))
               .where(F.col("atualizado") > timestamp_literal(presets.CUSTOMER_UPDATED_AFTER))
               .withColumn("nascimento", parse_birth_date(F.col("nascimento"))))
    banded = cleaned.withColumn("faixa_etaria", age_band(age_years(F.col("nascimento"), as_of)))
    return banded.select(*DIMENSION_COLUMNS)


def profile_history(clientes: DataFrame, registry: DataFrame) -> DataFrame:
    """Every version of a customer's details with its period of validity.

    Of several records of a userid at one update time only the survivor counts.  A record whose details equal those
    before it continues their version; the last version of a userid is open-ended.
    """
    details = ["cpf", *ATTRIBUTE_COLUMNS]
    known = attach_user_id(customers_only(clientes).where(F.col("atualizado").isNotNull()), registry)
    rows = keep_first(known.where(F.col("userid").isNotNull()), ["userid", "atualizado"], LATEST_ORDER)
    by_time = Window.partitionBy("userid").orderBy("atualizado")
    now = F.struct(*details)
    changed = rows.withColumn("__before", F.lag(now).over(by_time)).where(~F.col("__before").eqNullSafe(now))
    return changed.select("userid", F.row_number().over(by_time).alias("version"), *details,
                          F.col("atualizado").alias("valid_from"), F.lead("atualizado").over(by_time).alias("valid_to"))


def age_bands(clientes: DataFrame, as_of: dt.date) -> DataFrame:
    birth = parse_birth_date(F.col("nascimento"))
    return clientes.select("id", birth.alias("nascimento"),
                           age_band(age_years(birth, as_of)).alias("faixa_etaria"))


_RECORD_ORDER_SQL = "atualizado, id, cpf, nome, nascimento, genero, email, telefone, cep"
_RECORD_ORDER_REVERSED_SQL = ("atualizado DESC NULLS FIRST, id DESC NULLS FIRST, cpf DESC NULLS FIRST, "
                              "nome DESC NULLS FIRST, nascimento DESC NULLS FIRST, "
                              "genero DESC NULLS FIRST, email DESC NULLS FIRST, "
                              "telefone DESC NULLS FIRST, cep DESC NULLS FIRST")


def _fill_sql(col: str, key: str) -> str:
    frame_after = (f"OVER (PARTITION BY {key} ORDER BY {_RECORD_ORDER_SQL} "
                   "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)")
    frame_all = (f"OVER (PARTITION BY {key} ORDER BY {_RECORD_ORDER_SQL} "
                 "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)")
    return (f"CASE WHEN {key} IS NULL THEN {col} ELSE coalesce({col}, "
            f"first_value({col} IGNORE NULLS) {frame_after}, "
            f"last_value({col} IGNORE NULLS) {frame_all}) END")


FILL_CPF_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN email IS NOT NULL AND nome IS NOT NULL THEN email || nome END AS m
  FROM stg_clientes)
SELECT id, {_fill_sql('cpf', 'm')} AS cpf, nome, nascimento, genero, email, telefone, cep, atualizado
FROM c
"""

FILL_ATTRIBUTES_SQL = f"""
SELECT id, cpf, {_fill_sql('nome', 'cpf')} AS nome, {_fill_sql('nascimento', 'cpf')} AS nascimento,
       {_fill_sql('genero', 'cpf')} AS genero, {_fill_sql('email', 'cpf')} AS email,
       {_fill_sql('telefone', 'cpf')} AS telefone, {_fill_sql('cep', 'cpf')} AS cep, atualizado
FROM stg_clientes
"""

CANDIDATE_USER_ID_SQL = """
SELECT id, coalesce(cpf, email || nome, id) AS identity_key,
       substr(sha256(coalesce(cpf, email || nome, id)), 1, 20) AS userid
FROM stg_clientes
"""

ASSIGN_USER_IDS_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN email IS NOT NULL AND nome IS NOT NULL THEN email || nome END AS m
  FROM stg_clientes),
f AS (
  SELECT id, {_fill_sql('cpf', 'm')} AS cpf, nome, nascimento, genero, email, telefone, cep,
         atualizado, m
  FROM c),
n AS (
  SELECT id, coalesce(cpf, m, id) AS k,
         row_number() OVER (PARTITION BY id ORDER BY (cpf IS NULL) DESC, {_RECORD_ORDER_REVERSED_SQL}) AS rn
  FROM f
  WHERE (email IS NOT NULL OR cpf IS NOT NULL) AND id NOT IN (SELECT id FROM d_userid))
SELECT id, userid FROM d_userid
UNION ALL
SELECT id, substr(sha256(k), 1, 20) FROM n WHERE rn = 1
"""

ATTACH_USER_ID_SQL = """
SELECT c.id, c.cpf, c.nome, c.nascimento, c.genero, c.email, c.telefone, c.cep, c.atualizado, r.userid
FROM stg_clientes c LEFT JOIN d_userid r ON c.id = r.id
"""

FIND_UNREGISTERED_SQL = """
SELECT id, count(*) AS records FROM stg_clientes
WHERE id NOT IN (SELECT id FROM d_userid) GROUP BY id
"""

LATEST_CUSTOMER_RECORD_SQL = """
SELECT userid, id, cpf, nome, nascimento, genero, email, telefone, cep, atualizado FROM (
  SELECT r.userid, c.*, row_number() OVER (
    PARTITION BY r.userid
    ORDER BY c.atualizado DESC NULLS LAST, c.id DESC NULLS LAST, c.cpf, c.nome, c.nascimento,
             c.genero, c.email, c.telefone, c.cep) AS rn
  FROM stg_clientes c JOIN d_userid r ON c.id = r.id)
WHERE rn = 1
"""


def _word_sql(names) -> str:
    return r"(?i)(^|[^\pL\pN_])(" + "|".join(names) + r")($|[^\pL\pN_])"


RESOLVE_GENDER_SQL = f"""
SELECT c.id, c.nome, c.genero,
  CASE WHEN regexp_matches(c.nome, '{_word_sql(presets.FEMALE_OVERRIDE_NAMES)}') THEN 'FEMININO'
       WHEN regexp_matches(c.nome, '{_word_sql(presets.MALE_OVERRIDE_NAMES)}') THEN 'MASCULINO'
       WHEN c.genero IN ('MASCULINO', 'FEMININO') THEN c.genero
       WHEN c.genero IS NULL AND l.gender = 'male' THEN 'MASCULINO'
       WHEN c.genero IS NULL AND l.gender = 'female' THEN 'FEMININO'
       ELSE 'NÃO INFORMADO' END AS genero_final
FROM stg_clientes c
LEFT JOIN lexico_nomes l
  ON l.first_name = upper(substr(split_part(c.nome, ' ', 1), 1, 1))
                    || lower(substr(split_part(c.nome, ' ', 1), 2))
"""


def _email_sql(col: str) -> str:
    out = f"regexp_replace({col}, '\\.com\\.com$', '.com')"
    for wrong, right in presets.EMAIL_DOMAIN_RULES:
        out = f"regexp_replace({out}, '{wrong}', '{right}', 'g')"
    return out


REPAIR_EMAIL_DOMAINS_SQL = f"""
SELECT id, email, {_email_sql('email')} AS email_corrigido FROM stg_clientes
"""

AGE_BAND_SQL = """
WITH p AS (
  SELECT id, CASE WHEN regexp_matches(nascimento, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN CAST(try_strptime(nascimento, '%Y-%m-%d') AS DATE) END AS d
  FROM stg_clientes),
q AS (
  SELECT id, CASE WHEN d BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN d END AS d FROM p)
SELECT id, d AS nascimento,
  CASE WHEN d IS NULL THEN 'desconhecido'
       WHEN floor(date_diff('day', d, DATE '2027-01-01') / 365) < 18 THEN '< 18'
       WHEN floor(date_diff('day', d, DATE '2027-01-01') / 365) < 30 THEN '18 a 29'
       WHEN floor(date_diff('day', d, DATE '2027-01-01') / 365) < 40 THEN '30 a 39'
       WHEN floor(date_diff('day', d, DATE '2027-01-01') / 365) < 50 THEN '40 a 49'
       WHEN floor(date_diff('day', d, DATE '2027-01-01') / 365) < 60 THEN '50 a 59'
       WHEN floor(date_diff('day', d, DATE '2027-01-01') / 365) < 70 THEN '60 a 69'
       ELSE '70+' END AS faixa_etaria
FROM q
"""

PROFILE_HISTORY_SQL = """
WITH known AS (
  SELECT r.userid, c.*, row_number() OVER (
    PARTITION BY r.userid, c.atualizado
    ORDER BY c.id DESC, c.cpf, c.nome, c.nascimento, c.genero, c.email, c.telefone, c.cep) AS place
  FROM stg_clientes c JOIN d_userid r ON c.id = r.id WHERE c.atualizado IS NOT NULL
), details AS (
  SELECT userid, cpf, nome, nascimento, genero, email, telefone, cep, atualizado,
         row(cpf, nome, nascimento, genero, email, telefone, cep)::VARCHAR AS now
  FROM known WHERE place = 1
), marked AS (
  SELECT *, lag(now) OVER (PARTITION BY userid ORDER BY atualizado) AS before FROM details
)
SELECT userid, CAST(row_number() OVER w AS INTEGER) AS version, cpf, nome, nascimento, genero, email, telefone, cep,
       atualizado AS valid_from, lead(atualizado) OVER w AS valid_to
FROM marked WHERE now IS DISTINCT FROM before
WINDOW w AS (PARTITION BY userid ORDER BY atualizado)
"""
