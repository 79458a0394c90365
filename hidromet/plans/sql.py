"""Building blocks of the DuckDB statements that state what the jobs return.

DuckDB's ``avg`` of a decimal goes through a double and can miss half-cent
ties, so these statements take exact means from integer sums: a value
with 10 fraction digits is summed as a ``HUGEINT`` of its unscaled digits and
rounded half away from zero with integer division.
"""

from __future__ import annotations


def half_away(num: str, den: str) -> str:
    """``round(num / den)`` half away from zero, for HUGEINT ``num`` and positive ``den``."""
    return (
        f"(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
        f"ELSE -((2 * (-({num})) + ({den})) // (2 * ({den}))) END)"
    )


def unscaled(col: str, scale: int = 10) -> str:
    """The unscaled digits of a decimal with ``scale`` fraction digits, as HUGEINT."""
    return f"(({col}) * {10**scale})::HUGEINT"


def mean_cents(col: str, scale: int = 10) -> str:
    """Aggregate: exact mean of ``col`` in hundredths (HUGEINT), NULL without values."""
    s = f"sum({unscaled(col, scale)})"
    n = f"count({col})"
    return f"(CASE WHEN {n} = 0 THEN NULL ELSE {half_away(s, f'{n} * {10**(scale - 2)}')} END)"


def cents_mean_cents(col: str) -> str:
    """Aggregate: exact mean, in hundredths, of a HUGEINT column already in hundredths."""
    return f"(CASE WHEN count({col}) = 0 THEN NULL ELSE {half_away(f'sum({col})', f'count({col})')} END)"


def total_cents(col: str) -> str:
    """Aggregate: ``round(sum(col), 2)`` in hundredths (HUGEINT)."""
    return f"(round(sum({col}), 2) * 100)::HUGEINT"


def as_double(cents: str) -> str:
    return f"(({cents})::DOUBLE / 100)"


FACT_CTE = """fact AS (
    SELECT fecha_referencia AS fecha,
           CAST(year(fecha_referencia) AS INTEGER) AS anio,
           CAST((month(fecha_referencia) + 1) // 2 AS INTEGER) AS bimestre,
           alcaldia, colonia, indice_des, consumo_total, consumo_prom
    FROM consumo_crudo
    WHERE fecha_referencia IS NOT NULL AND alcaldia IS NOT NULL
      AND colonia IS NOT NULL AND indice_des IS NOT NULL
)"""

# Daily weather: the daily mean temperature is kept as HUGEINT with 14
# fraction digits, rounded half away from zero, like Spark's decimal ``avg``.
DAY_CTE = f"""day_raw AS (
    SELECT CAST(fecha_hora AS DATE) AS fecha,
           max(temperatura) AS temp_maxima,
           min(temperatura) AS temp_minima,
           sum({unscaled('temperatura')}) AS t_su,
           count(temperatura) AS t_n,
           sum({unscaled('CAST(humedad_relativa AS DECIMAL(24,10))')}) AS h_su,
           count(humedad_relativa) AS h_n,
           sum(lluvia) AS lluvia_total
    FROM clima_crudo
    WHERE fecha_hora IS NOT NULL
    GROUP BY 1
),
day AS (
    SELECT fecha,
           CAST(year(fecha) AS INTEGER) AS anio,
           CAST((month(fecha) + 1) // 2 AS INTEGER) AS bimestre,
           temp_maxima, temp_minima,
           CASE WHEN t_n = 0 THEN NULL ELSE {half_away('t_su * 10000', 't_n')} END AS t14,
           CASE WHEN h_n = 0 THEN NULL ELSE {half_away('h_su * 10000', 'h_n')} END AS h14,
           lluvia_total
    FROM day_raw
)"""

# Mean of daily means in hundredths: the daily means have 14 fraction digits.
PERIOD_TEMP_CENTS = (
    f"(CASE WHEN count(t14) = 0 THEN NULL ELSE {half_away('sum(t14)', 'count(t14) * 1000000000000')} END)"
)

WEATHER_PERIOD_CTE = f"""weather AS (
    SELECT anio, bimestre,
           {PERIOD_TEMP_CENTS} AS temp_c,
           count(*) FILTER (WHERE temp_maxima >= 28) AS dias_ola_calor,
           count(*) FILTER (WHERE temp_minima <= 10) AS dias_frio,
           {total_cents('lluvia_total')} AS lluvia_c
    FROM day GROUP BY anio, bimestre
)"""


def grouped_cte(name: str, keys: str, count: bool = True) -> str:
    """Per-record measures per ``keys`` over ``fact``, in hundredths."""
    extra = ", count(*) AS registros" if count else ""
    return f"""{name} AS (
    SELECT {keys},
           {total_cents('consumo_total')} AS total_c,
           {mean_cents('consumo_prom')} AS prom_c{extra}
    FROM fact GROUP BY {keys}
)"""


PERIOD_REPORT_CTE = f"""{FACT_CTE},
{DAY_CTE},
{WEATHER_PERIOD_CTE},
{grouped_cte('water', 'anio, bimestre', count=False)},
report AS (
    SELECT w.anio, w.bimestre, w.total_c, w.prom_c, c.temp_c,
           c.dias_ola_calor, c.dias_frio, c.lluvia_c
    FROM water w JOIN weather c ON w.anio = c.anio AND w.bimestre = c.bimestre
)"""


def guarded_corr(y: str, x: str) -> str:
    """Aggregate: Pearson correlation, NULL for fewer than two pairs or a constant side."""
    both = f"({y}) IS NOT NULL AND ({x}) IS NOT NULL"
    return (
        f"CASE WHEN min({y}) FILTER (WHERE {both}) < max({y}) FILTER (WHERE {both}) "
        f"AND min({x}) FILTER (WHERE {both}) < max({x}) FILTER (WHERE {both}) "
        f"THEN corr({y}, {x}) END"
    )


def rollup_select(keys: str, source: str, where: str = "", count: bool = True) -> str:
    """Per-period measures per ``keys`` over a per-period CTE in hundredths."""
    extra = ", CAST(sum(registros) AS BIGINT) AS registros" if count else ""
    return f"""SELECT {keys},
           sum(total_c) AS total_c,
           {cents_mean_cents('prom_c')} AS prom_c{extra}
    FROM {source} {where} GROUP BY {keys}"""
