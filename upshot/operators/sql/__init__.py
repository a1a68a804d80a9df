"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file reads the input tables as views named after them. Shared common
table expressions are written once: ``@CLEAN@`` expands to ``clean`` (one current valid
record per unit), ``@ALIGNED@`` to ``aligned`` (clean units joined to current valid outside
scores) and ``@VALID@`` to the condition that a record is valid. Tests run these in DuckDB and compare with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

_VALID = " AND ".join(
    ["coalesce(treatment IN (0, 1), false)", "coalesce(visit IN (0, 1), false)",
     "coalesce(conversion IN (0, 1), false)"]
    + [f"f{i} IS NOT NULL AND NOT isnan(f{i})" for i in range(12)])

_REASON = "CASE " + " ".join(
    [f"WHEN NOT coalesce({c} IN (0, 1), false) THEN '{c}'" for c in ("treatment", "visit", "conversion")]
    + [f"WHEN f{i} IS NULL OR isnan(f{i}) THEN 'f{i}'" for i in range(12)]) + " END"

CURRENT_CTE = ("current_rec AS (SELECT *, " + _REASON + " AS reason FROM trials "
               "QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY loaded_at DESC) = 1)")

CLEAN_CTE = CURRENT_CTE + ", clean AS (SELECT * EXCLUDE (reason) FROM current_rec WHERE reason IS NULL)"

ALIGNED_CTE = (
    "cur_scores AS (SELECT unit_id, model, score, count(*) OVER (PARTITION BY unit_id, model) AS n_rows "
    "FROM unit_scores QUALIFY row_number() OVER (PARTITION BY unit_id, model ORDER BY scored_at DESC) = 1), "
    "aligned AS (SELECT s.unit_id, s.model, s.score, c.test_id, c.treatment, c.visit, c.conversion "
    "FROM cur_scores s JOIN clean c ON s.unit_id = c.unit_id "
    "WHERE s.score IS NOT NULL AND NOT isnan(s.score))")


def load_sql(name: str) -> str:
    """The reference SQL of a query, with shared expressions expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return text.replace("@ALIGNED@", ALIGNED_CTE).replace("@CLEAN@", CLEAN_CTE).replace(
        "@CURRENT@", CURRENT_CTE).replace("@VALID@", _VALID)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
