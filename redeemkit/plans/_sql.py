"""SQL fragments, in DuckDB's dialect, that restate the parsing and feature rules.

They build the reference SQL each job module carries as its own test: the
same rules written independently of the Spark expressions, over the tables
registered as views under their names.
"""

from __future__ import annotations

WS = " \t\n\r\f\v"


def coupon_present(c: str = "Coupon_id") -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ('null', '', 'fixed'))"


def date_present(d: str = "Date") -> str:
    return f"({d} IS NOT NULL AND {d} NOT IN ('null', ''))"


def consumption_class(c: str = "Coupon_id", d: str = "Date") -> str:
    cp, dp = coupon_present(c), date_present(d)
    return (
        f"CASE WHEN {cp} AND {dp} THEN 'positive' WHEN {cp} THEN 'negative' "
        f"WHEN {dp} THEN 'normal' ELSE 'other' END"
    )


def trimmed(x: str) -> str:
    return f"trim({x}, E'{WS.encode('unicode_escape').decode()}')"


def loose_int(x: str) -> str:
    return rf"(CASE WHEN regexp_matches({x}, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST({trimmed(x)} AS BIGINT) END)"


def strict_count(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS BIGINT) END)"


def loose_double(x: str) -> str:
    t = trimmed(x)
    return (
        f"(CASE WHEN regexp_matches(lower({t}), '^[+-]?nan$') THEN CAST('NaN' AS DOUBLE) "
        rf"WHEN regexp_matches(lower({t}), '^\+?inf(inity)?$') THEN CAST('inf' AS DOUBLE) "
        f"WHEN regexp_matches(lower({t}), '^-inf(inity)?$') THEN CAST('-inf' AS DOUBLE) "
        rf"WHEN regexp_matches({t}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def valid_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[0-9]{{8}}$') THEN CAST(try_strptime({x}, '%Y%m%d') AS DATE) END)"


def half_up(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN sign({n}) * ((20000 * abs({n}) + ({d})) // (2 * ({d}))) / 10000.0 END)"


def discount(x: str = "Discount_rate", mode: str = "reference") -> str:
    parts = f"string_split({x}, ':')"
    first, second = loose_double(f"{parts}[1]"), loose_double(f"{parts}[2]")
    ratio = f"(CASE WHEN {first} > 0 AND NOT isnan({first}) AND {second} IS NOT NULL THEN {second} / {first} END)"
    if mode == "reference":
        colon = f"CASE len({parts}) WHEN 2 THEN {second} WHEN 3 THEN {ratio} END"
        plain = loose_double(x)
    else:
        colon = f"CASE WHEN len({parts}) IN (2, 3) THEN {ratio} END"
        r = loose_double(x)
        plain = f"CASE WHEN {r} >= 0 AND {r} <= 1 AND NOT isnan({r}) THEN 1.0 - {r} END"
    return (
        f"(CASE WHEN {x} IS NULL OR {x} IN ('null', '') THEN CAST(NULL AS DOUBLE) "
        f"WHEN contains({x}, ':') THEN {colon} ELSE {plain} END)"
    )


def distance(x: str = "Distance") -> str:
    return f"coalesce({loose_double(x)}, 11.0)"


def label(received: str = "Date_received", used: str = "Date", mode: str = "reference") -> str:
    if mode == "reference":
        gap = f"({loose_int(used)} - {loose_int(received)})"
    else:
        gap = f"date_diff('day', {valid_date(received)}, {valid_date(used)})"
    return f"CAST(CASE WHEN {gap} BETWEEN 0 AND 15 THEN 1 ELSE 0 END AS INTEGER)"


def _n(x: str) -> str:
    return f"(CASE WHEN length({x}) = 8 THEN {loose_int(x)} END)"


def month(x: str = "Date_received", mode: str = "reference") -> str:
    if mode == "reference":
        return f"CAST(((({_n(x)} % 10000) + 10000) % 10000) // 100 AS INTEGER)"
    return f"CAST(month({valid_date(x)}) AS INTEGER)"


def weekday(x: str = "Date_received", mode: str = "reference") -> str:
    if mode == "reference":
        return f"CAST(((({_n(x)} % 100) + 100) % 100) % 7 + 1 AS INTEGER)"
    return f"CAST(isodow({valid_date(x)}) AS INTEGER)"


def weekend(x: str = "Date_received", mode: str = "reference") -> str:
    return f"CAST(CASE WHEN {weekday(x, mode)} IN (6, 7) THEN 1 ELSE 0 END AS INTEGER)"


def year_end(x: str = "Date_received", mode: str = "reference") -> str:
    return f"CAST(CASE WHEN {month(x, mode)} IN (11, 12) THEN 1 ELSE 0 END AS INTEGER)"


def coupon_type(x: str = "Discount_rate", mode: str = "reference") -> str:
    n = f"len(string_split({x}, ':'))"
    colon = f"CASE {n} WHEN 2 THEN 1 WHEN 3 THEN 2 END" if mode == "reference" else f"CASE WHEN {n} IN (2, 3) THEN 2 END"
    return f"CAST(CASE WHEN {x} IS NULL OR {x} = 'null' THEN 0 WHEN contains({x}, ':') THEN {colon} ELSE 1 END AS INTEGER)"


def feature_select(labelled: bool = True, mode: str = "reference") -> str:
    """The added feature columns, in table order, as a SELECT list."""
    cols = [f"{discount(mode=mode)} AS discount_rate_num", f"{distance()} AS distance_num"]
    if labelled:
        cols.append(f"{label(mode=mode)} AS label")
    cols += [
        f"{month(mode=mode)} AS month",
        f"{weekday(mode=mode)} AS weekday",
        f"{weekend(mode=mode)} AS is_weekend",
        f"{year_end(mode=mode)} AS is_end_of_year",
        f"{coupon_type(mode=mode)} AS coupon_type",
    ]
    return ",\n       ".join(cols)


OFFLINE = "User_id, Merchant_id, Coupon_id, Discount_rate, Distance, Date_received, Date"
SCORING = "User_id, Merchant_id, Coupon_id, Discount_rate, Distance, Date_received"
ONLINE = "User_id, Merchant_id, Action, Coupon_id, Discount_rate, Date_received, Date"


def filled(col: str, is_double: bool) -> str:
    if is_double:
        return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END"
    return f"coalesce({col}, 0)"


def filled_inputs(prefix: str = "") -> list[str]:
    """The six model inputs with NULL and NaN set to 0, in vector order."""
    return [
        filled(f"{prefix}discount_rate_num", True),
        filled(f"{prefix}distance_num", True),
        filled(f"{prefix}month", False),
        filled(f"{prefix}weekday", False),
        filled(f"{prefix}is_weekend", False),
        filled(f"{prefix}is_end_of_year", False),
    ]
