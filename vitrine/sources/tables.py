"""Staging inputs: where they are read and which columns each must have."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each input must carry; extra columns are allowed and pass through
# wherever a job keeps all columns.
REQUIRED_COLUMNS = {
    "stg_clientes": ["id", "cpf", "nome", "nascimento", "genero", "email", "telefone", "cep",
                     "atualizado"],
    "stg_transacoes": ["transacaoid", "id", "loja", "origem", "empreendimento", "contrato",
                       "campanhaid", "data", "valor"],
    "d_contratos": ["ue", "contrato", "rede", "categoria", "ramo"],
    "stg_interesses": ["id", "marca", "origem"],
    "stg_cadastros": ["id"],
    "historico_acessos_individuais_wifi": ["id", "empreendimento", "started", "closed"],
    "stg_agregacoes_acessos_individuais_wifi": ["id", "empreendimento", "dia_favorito",
                                                "ultima_visita", "visitas", "visitas_l30",
                                                "visitas_l365", "tempo_medio_conexao_minutos",
                                                "cliente_lojista"],
    "d_userid": ["id", "userid"],
    "lexico_nomes": ["first_name", "gender"],
}

STAGING_TABLES = ["stg_clientes", "stg_transacoes", "d_contratos", "stg_interesses",
                  "stg_cadastros", "historico_acessos_individuais_wifi",
                  "stg_agregacoes_acessos_individuais_wifi"]


class Staging:
    """Parquet staging tables under one folder, one ``<name>.parquet`` each."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return require_columns(df, name)


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail early, naming the table, when a required column is absent."""
    required = REQUIRED_COLUMNS.get(name, [])
    lower = {c.lower(): c for c in df.columns}
    missing = [c for c in required if c not in df.columns and c not in lower]
    if missing:
        raise ValueError(f"{name} lacks required columns {missing}")
    renames = {lower[c]: c for c in required if c not in df.columns and c in lower}
    for old, new in renames.items():
        df = df.withColumnRenamed(old, new)
    return df


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int = 64,
              fetch_size: int = 10_000, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table in parallel slices of ``partition_column``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc_truncate(df: DataFrame, url: str, table: str, batch_rows: int = 100_000,
                        properties: dict[str, str] | None = None) -> None:
    """Full reload of a database table, keeping its definition (TRUNCATE, then insert)."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("truncate", "true")
              .option("batchsize", batch_rows))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
