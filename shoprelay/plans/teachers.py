"""Build teacher records from the direct children of the site's parent teacher term."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoprelay.config import Run, SiteConfig
from shoprelay.operators.joins import FULL_SCOPE, Scope
from shoprelay.operators.taxonomy import get_child_terms
from shoprelay.sources.shop import Shop


def get_teacher_terms(shop: Shop, site: SiteConfig) -> DataFrame:
    """Return the (term_id, name) of each teacher."""
    return get_child_terms(shop.terms, shop.taxonomy, site.teacher_parent)


def teacher_records(shop: Shop, run: Run, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Build one record for each teacher in scope."""
    teachers = scope.limit(get_teacher_terms(shop, run.site), "term_id")
    return teachers.selectExpr(
        "term_id AS teacher_id", "name", "false AS also_a_member"
    )
