"""The cleaning rules in reference SQL (DuckDB).

Tests run these next to the DataFrame code as an independent statement of the
same rules: lenient int, double and timestamp casts and the required-key filter.
"""

from __future__ import annotations

from orderlake.contracts import ALL_CONTRACTS, TopicContract


def sql_text(c: str) -> str:
    return f"trim({c}, ' ')"


def sql_int(c: str) -> str:
    t = sql_text(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
            f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END")


def sql_double(c: str) -> str:
    t = sql_text(c)
    return (f"CASE WHEN {t} = 'NaN' THEN 'NaN'::DOUBLE "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def sql_timestamp(c: str) -> str:
    gate = ("regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            "([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([+-][0-9]{{2}}:[0-9]{{2}}|Z)?)?')").format(c=c)
    spaced = f"replace({c}, 'T', ' ')"
    return (f"CASE WHEN {gate} THEN CASE "
            f"WHEN length({c}) = 10 THEN TRY_STRPTIME({c}, '%Y-%m-%d') "
            f"WHEN length({c}) = 19 THEN TRY_STRPTIME({spaced}, '%Y-%m-%d %H:%M:%S') "
            f"ELSE timezone('UTC', TRY_STRPTIME(replace({spaced}, 'Z', '+00:00'), "
            f"'%Y-%m-%d %H:%M:%S%z')) END END")


def sql_clean(contract: TopicContract) -> str:
    cols = []
    for c in contract.columns:
        if c in contract.timestamps:
            cols.append(f"{sql_timestamp(c)} AS {c}")
        elif c in contract.ints:
            cols.append(f"{sql_int(c)} AS {c}")
        elif c in contract.doubles:
            cols.append(f"{sql_double(c)} AS {c}")
        else:
            cols.append(c)
    where = " AND ".join(f"{c} IS NOT NULL" for c in contract.required)
    return f"clean_{contract.topic} AS (SELECT {', '.join(cols)} FROM {contract.table} WHERE {where})"


CLEAN_TABLES_SQL = "WITH " + ",\n".join(sql_clean(c) for c in ALL_CONTRACTS)
