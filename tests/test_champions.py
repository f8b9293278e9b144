"""A rollback checked on a few versions and requests written by hand."""

from tabcycle.operators.registry import VERSIONS_SCHEMA
from tabcycle.plans.champions import roll_back


def test_roll_back_moves_only_failing_models(spark):
    replaced = {"reason": "replaced_by_better_model", "owner": "pricing"}

    def version(model, number, stage, tags=None):
        return (model, number, f"{model}{number}", stage, None, tags, None)

    versions = spark.createDataFrame([
        version("a", 1, "Archived", replaced), version("a", 2, "Archived", replaced), version("a", 3, "Archived", {"reason": "not_promoted"}),
        version("a", 4, "Production"), version("a", 5, "Archived", replaced), version("b", 1, "Archived", replaced), version("b", 2, "Production"),
        version("c", 1, "Production"), version("d", 1, "Staging"),
    ], VERSIONS_SCHEMA)

    def requests(model, number, good, bad):
        return [(model, number, None)] * good + [(model, number, "timeout")] * bad

    log = requests("a", 4, 19, 1) + requests("a", 2, 5, 5) + requests("b", 2, 1, 8) + requests("c", 1, 0, 10) + requests("d", 1, 0, 50)
    report, after = roll_back(versions, spark.createDataFrame(log, "model_name string, model_version int, error_type string"))
    got = {r.model_name: (r.version, float(r.error_pct), r.outcome, r.fallback_version) for r in report.collect()}
    # 5 % fails; version 2 of "a" fails as well; nine requests to "b" are too few to judge; "c" has no earlier champion
    assert got == {"a": (4, 5.0, "rolled_back", 1), "b": (2, 88.89, "kept", None), "c": (1, 100.0, "no_fallback", None)}
    before = {(r.model_name, r.version): (r.stage, r.tags) for r in versions.collect()}
    changed = {(r.model_name, r.version): (r.stage, r.tags) for r in after.collect()}
    assert {k: v for k, v in changed.items() if v != before[k]} == {
        ("a", 1): ("Production", {"owner": "pricing", "status": "champion", "reason": "restored"}),
        ("a", 4): ("Archived", {"status": "archived", "reason": "failed_requests"}),
    }
