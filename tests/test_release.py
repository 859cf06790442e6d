"""Releases of job definitions onto installed ones."""

from __future__ import annotations

import pytest

from stellate.operators.release import apply_release


def tables(spark, templates, flows, steps):
    rest = "created_at timestamp, created_by string"
    return {
        "flow_template": spark.createDataFrame(templates, f"id long, nk string, type string, template_src string, {rest}"),
        "flow": spark.createDataFrame(flows, f"id long, dag_id string, dag_start_date string, id_template long, {rest}"),
        "flow_step": spark.createDataFrame(steps, f"id long, name string, id_template long, cmd string, {rest}"),
    }


def test_a_release_keeps_start_dates_and_commands(spark):
    installed = tables(
        spark,
        [(3, "job", "dag", "old", None, "a"), (5, "later", "dag", "old", None, "a")],
        [(1, "load", "2019", 9, None, "a"), (2, "other", "2018", None, None, "a")],
        [(4, "run", 9, "keep", None, "a")],
    )
    release = {name: table.drop("id", "id_template") for name, table in tables(
        spark,
        [(0, "job", "dag", "new", None, "r"), (0, "Job", "dag", "new", None, "r")],
        [(0, "load", "2020", 0, None, "r"), (0, "fresh", "2020", 0, None, "r")],
        [(0, "run", 0, "new", None, "r")],
    ).items()}
    after = apply_release(installed, release)
    templates = {tuple(r)[:4] for r in after["flow_template"].collect()}
    assert templates == {(3, "job", "dag", "new"), (5, "later", "dag", "old"), (6, "Job", "dag", "new")}
    flows = {(r.id, r.dag_id, r.dag_start_date, r.id_template, r.created_by) for r in after["flow"].collect()}
    assert flows == {(1, "load", "2019", 3, "r"), (2, "other", "2018", 3, "a"), (3, "fresh", "2020", 3, "r")}
    # There is no template of type "task".
    assert [(r.id, r.cmd, r.id_template) for r in after["flow_step"].collect()] == [(4, "keep", None)]
    release["flow"] = release["flow"].unionAll(release["flow"])
    with pytest.raises(ValueError):
        apply_release(installed, release)
