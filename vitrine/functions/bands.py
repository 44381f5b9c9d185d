"""Birth-date parsing, age bands and purchase-value bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine import presets


def parse_birth_date(col: Column) -> Column:
    """ISO 'YYYY-MM-DD' naming a real date in the supported range, else null."""
    parsed = F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
    return F.when(parsed.between(F.lit(presets.BIRTH_DATE_MIN), F.lit(presets.BIRTH_DATE_MAX)),
                  parsed)


def age_years(birth: Column, as_of: dt.date) -> Column:
    """Whole years as days // 365, so leap days are ignored."""
    return F.floor(F.datediff(F.lit(as_of), birth) / presets.DAYS_PER_YEAR).cast("int")


def age_band(age: Column, bands=None, unknown: str | None = None) -> Column:
    bands = bands or presets.AGE_BANDS
    out = F.when(age.isNull(), F.lit(unknown or presets.AGE_UNKNOWN))
    for i, (_, label) in enumerate(bands):
        upper = bands[i + 1][0] if i + 1 < len(bands) else None
        out = out.when(age < upper, F.lit(label)) if upper is not None else out.otherwise(F.lit(label))
    return out


def value_band(value: Column, check_nan: bool = False, bands=None) -> Column:
    """Band label of an amount; null (and NaN for doubles) is unknown."""
    bands = bands or presets.VALUE_BANDS
    unknown = value.isNull() | F.isnan(value) if check_nan else value.isNull()
    out = F.when(unknown, F.lit(presets.VALUE_UNKNOWN[0]))
    for upper, inclusive, label, _ in bands:
        if upper is None:
            out = out.otherwise(F.lit(label))
        else:
            out = out.when(value <= upper if inclusive else value < upper, F.lit(label))
    return out


def value_band_order(label: Column, bands=None) -> Column:
    """Sort position 1..n of a band label; any other label is 0."""
    bands = bands or presets.VALUE_BANDS
    labels = F.array(*[F.lit(b[2]) for b in bands])
    return F.coalesce(F.array_position(labels, label), F.lit(0)).cast("int")
