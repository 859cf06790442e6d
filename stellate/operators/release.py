"""Releases of job definitions: templates, jobs and steps upserted by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.operators.merge import update_from_lookup, upsert

# Name column of each catalog table, and the columns that an installed row takes from a
# release.  Start dates and commands belong to the installation and stay.
NAMES = {"flow_template": "nk", "flow": "dag_id", "flow_step": "name"}
TAKEN = {
    "flow_template": ["type", "template_src", "created_at", "created_by"],
    "flow": ["created_at", "created_by"],
    "flow_step": ["created_at", "created_by"],
}


def apply_release(installed: dict[str, DataFrame], release: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three catalog tables after a release.

    Released rows replace installed ones of the same name and keep their ids; new ones
    get ids above the table's maximum; a name released twice is an error.  Afterwards
    every job uses the oldest template of type ``dag`` and every step that of type
    ``task``, or none if there is no such template.
    """
    tables = {name: upsert(installed[name], release[name], key, TAKEN[name]) for name, key in NAMES.items()}
    for name, kind in (("flow", "dag"), ("flow_step", "task")):
        oldest = tables["flow_template"].where(F.col("type") == kind).agg(F.min("id").alias("id"))
        tables[name] = update_from_lookup(tables[name], "id_template", oldest, "id")
    return tables
