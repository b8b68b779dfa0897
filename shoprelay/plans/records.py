"""Build full records for a CRM object type, limited to the fields the site's CRM supports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoprelay.config import Run
from shoprelay.operators.joins import FULL_SCOPE, Scope
from shoprelay.plans.members import member_records
from shoprelay.plans.orders import order_records
from shoprelay.plans.products import product_records
from shoprelay.plans.teachers import teacher_records
from shoprelay.schemas import MEMBER, ORDER, PRODUCT, TEACHER, CrmObject
from shoprelay.sources.shop import Shop

# Order items are excluded because their records also depend on the refund rule.
_RECORD_BUILDERS = {
    MEMBER.name: member_records,
    ORDER.name: order_records,
    PRODUCT.name: product_records,
    TEACHER.name: teacher_records,
}


def build_full_records(
    crm_object: CrmObject, shop: Shop, run: Run, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Build one record per member, order, product or teacher whose key is in scope."""
    return drop_unsupported_fields(
        _RECORD_BUILDERS[crm_object.name](shop, run, scope), crm_object, run
    )


def drop_unsupported_fields(
    records: DataFrame, crm_object: CrmObject, run: Run
) -> DataFrame:
    """Drop the fields that the site's CRM does not accept."""
    return records.drop(*run.site.unsent_fields.get(crm_object.name, ()))
