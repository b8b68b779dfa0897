"""Reference SQL specifications for the output of each job.

A `sql/<name>.sql` file next to a job's module defines the expected result of the job with that
name, for a default run on an empty state directory. The files use the DuckDB dialect and can
reference each other by name. Jobs never execute them: they serve as documentation and as expected
results for the tests.
"""

from __future__ import annotations

import re
from pathlib import Path

from shoprelay import codes

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _build_code_list_sql(columns: str, rows) -> str:
    return f"SELECT * FROM (VALUES {', '.join(map(repr, rows))}) AS list({columns})"


_CODE_LISTS = {
    "state_labels": _build_code_list_sql("code, label", codes.CRM_STATES.items()),
    "plan_labels": _build_code_list_sql("code, label", codes.PLANS.items()),
    "status_labels": _build_code_list_sql("code, label", codes.ORDER_STATUSES.items()),
    "facet_labels": _build_code_list_sql(
        "site, facet, code, label",
        [
            (site, facet, *entry)
            for site, facets in (
                ("production", codes.FACETS),
                ("staging", codes.STAGING_FACETS),
            )
            for facet, labels in facets.items()
            for entry in labels.items()
        ],
    ),
}


class SqlSpecs:
    """Registry of the SQL specs in this package and in any additional folders that extend them."""

    def __init__(self, *folders: Path):
        self._texts = dict(_CODE_LISTS)
        for folder in (Path(__file__).parent, *folders):
            for file in folder.rglob("*.sql"):
                self._texts[file.stem] = file.read_text(encoding="utf-8")

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query over the shop tables, with dependencies inlined as CTEs."""
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        clauses = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
        )
        return f"WITH {clauses}\nSELECT * FROM {name}"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        if name in self._texts and name not in ctes:
            for dependency in _TABLE_REFERENCE_PATTERN.findall(self._texts[name]):
                self._gather(dependency, ctes)
            ctes[name] = self._texts[name]
