"""Identity keys and user ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USERID_HEX_CHARS = 20


def match_key(email: Column, nome: Column) -> Column:
    """email followed by name, no separator; null unless both are present."""
    return F.concat(email, nome)


def identity_key(cpf: Column, email: Column, nome: Column, record_id: Column) -> Column:
    """CPF, else email+name, else the record's own id."""
    return F.coalesce(cpf, match_key(email, nome), record_id)


def hash_user_id(key: Column) -> Column:
    """First 20 lowercase hex characters of the unsalted SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(key.cast("string"), 256), 1, USERID_HEX_CHARS)


def namespace_id(col: Column, prefix: str) -> Column:
    """Prefix a source system's numeric id, e.g. ``WIFI-123``; null stays null."""
    return F.concat(F.lit(prefix), col.cast("string"))
