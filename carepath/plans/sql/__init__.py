"""DuckDB SQL that states what each job returns, over the source tables
registered as views under their own names. The test suite runs it next to
the Spark job and compares the rows.

``common.sql`` defines the staged events and the fact table once; each
``<job>.sql`` is a query over them. ``sql_statements`` joins the two into one
statement per job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Jobs whose SQL equals another job's (loads return the table they publish).
SAME_AS = {
    "events_staging_load": "events_staging",
    "medical_encounters_load": "encounters",
    "cost_summary_load": "cost_summary",
    "first_visits_load": "first_visits",
    "readmissions_load": "readmissions",
    "specialty_counts_load": "specialty_counts",
    "encounters_incremental_merge": "encounters",
    "encounters_stream_load": "encounters",
    "specialty_counts_stream": "specialty_counts",
    "medical_encounters": "encounters",
}


def statement(name: str) -> str:
    body = (HERE / f"{SAME_AS.get(name, name)}.sql").read_text().strip().rstrip(";")
    common = (HERE / "common.sql").read_text().strip().rstrip(",")
    return f"WITH {common},\n__q AS (\n{body}\n)\nSELECT * FROM __q"


def sql_statements() -> dict[str, str]:
    names = sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "common")
    return {n: statement(n) for n in [*names, *SAME_AS]}
