"""DuckDB fragments shared by the reference SQL of several jobs."""

from namehunt.functions.scores import INNER_EDGES, SCORE_RANGE_LABELS


def duck_hash(tag: str, expr: str) -> str:
    """``H(tag, x)``: the first 8 hex digits of ``md5(tag:x)`` as an integer."""
    return f"CAST(('0x' || substr(md5('{tag}:' || {expr}), 1, 8)) AS BIGINT)"


def duck_score(expr: str = "name") -> str:
    """The stand-in classifier's signed score of ``expr``."""
    conf = f"(CAST(5000 + {duck_hash('conf', expr)} % 5000 AS DOUBLE) / 10000)"
    return f"(CASE WHEN {duck_hash('label', expr)} % 2 = 0 THEN {conf} ELSE -{conf} END)"


def duck_nan(expr: str = "score") -> str:
    """NaN test that also catches NaN bit patterns DuckDB's ``isnan`` misses when reading Parquet."""
    return f"(isnan({expr}) OR lower(CAST({expr} AS VARCHAR)) LIKE '%nan%')"


def duck_bin(expr: str = "score") -> str:
    edges = ", ".join(repr(e) for e in INNER_EDGES)
    return (f"(CASE WHEN {expr} IS NULL OR {duck_nan(expr)} OR {expr} < -1 OR {expr} > 1 THEN NULL"
            f" ELSE CAST(len(list_filter(CAST([{edges}] AS DOUBLE[]), lambda e: e < {expr})) AS INTEGER) END)")


def duck_label(bin_expr: str = "bin") -> str:
    labels = ", ".join(f"'{s}'" for s in SCORE_RANGE_LABELS)
    return f"([{labels}][{bin_expr} + 1])"


def duck_int(expr: str) -> str:
    """Integer value of text after trimming spaces, null unless a plain 32-bit integer."""
    return f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN TRY_CAST(trim({expr}) AS INTEGER) END)"


KEPT_CANDIDATES = (
    f"kept AS (SELECT {duck_int('page')} AS page, {duck_int('level')} AS level, name FROM candidate_csv"
    f" WHERE {duck_int('page')} IS NOT NULL AND {duck_int('level')} IS NOT NULL AND name IS NOT NULL)")
USABLE = f"(score IS NOT NULL AND NOT {duck_nan()} AND score BETWEEN -1 AND 1)"
