"""Parsing raw delimited lines into typed records, with a reason for each rejected line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import parse_int, strip_ctl


def parse_delimited(df: DataFrame, line: str, fields: Sequence[tuple[str, str]],
                    sep: str = ",", trim: bool = True) -> DataFrame:
    """Split `line` on `sep` (no quoting) into typed fields, adding status and reason.

    fields: (name, type) in position order; types are 'string', 'int' or
    'bigint'. Extra fields are ignored. The first failure decides the reason:
    'null_line', 'too_few_fields', then 'bad_<name>' for the first field that
    does not parse. Rejected rows have null fields.
    """
    parts = F.split(F.col(line), sep if sep not in ".|" else "\\" + sep, -1)
    d = df.withColumn("_parts", parts)
    raw = {}
    for i, (name, _t) in enumerate(fields):
        v = F.get(F.col("_parts"), i)
        raw[name] = strip_ctl(v) if trim else v
    typed = {name: (raw[name] if t == "string" else parse_int(raw[name], t))
             for name, t in fields}
    d = d.withColumns({f"_f_{n}": c for n, c in typed.items()})
    reason = F.when(F.col(line).isNull(), F.lit("null_line")).when(
        F.size("_parts") < F.lit(len(fields)), F.lit("too_few_fields"))
    for name, t in fields:
        if t != "string":
            reason = reason.when(F.col(f"_f_{name}").isNull(), F.lit(f"bad_{name}"))
    d = d.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    d = d.withColumn("status", F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")))
    d = d.withColumns({name: F.when(ok, F.col(f"_f_{name}")) for name, _t in fields})
    return d.drop("_parts", *[f"_f_{n}" for n, _t in fields])
