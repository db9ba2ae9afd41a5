"""The secret scan's forest on reviewed findings that it never saw."""

from microrec.llm import queries


def judged(spark, tables, path):
    return {r.finding_id: r for r in queries.secret_findings(spark, tables, path).collect()}


def test_held_out_findings_are_told_apart(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/sf0.01/reviewed_findings.parquet")
    rows = {r.finding_id: r for r in table.collect()}
    found = judged(spark, f"{data_root}/sf0.01", f"{tmp_path}/first")
    assert {i: r.is_secret for i, r in found.items()} == {i: r.is_secret for i, r in rows.items()}
    held = {rows[i].value for i, r in found.items() if r.held_out}
    assert 0.15 <= len(held) / len({r.value for r in rows.values()}) <= 0.25
    assert not held & {rows[i].value for i, r in found.items() if not r.held_out}
    real, false = ([r.score for r in found.values() if r.held_out and r.is_secret == x] for x in (True, False))
    above = sum((a > b) + (a == b) / 2 for a in real for b in false)
    assert above / len(real) / len(false) >= 0.8
    quality = spark.read.parquet(f"{tmp_path}/first/quality").first()
    assert quality["findings"] == len(real) + len(false) and quality["precision"] > 0.6

    # Turning the verdicts of held-out findings round changes nothing but these.
    ids = [i for i, r in found.items() if r.held_out]
    turned = table.withColumn("is_secret", table.is_secret != table.finding_id.isin(ids))
    turned.write.parquet(f"{tmp_path}/reviewed_findings.parquet")
    again = judged(spark, str(tmp_path), f"{tmp_path}/second")
    assert all((r.score, r.held_out) == (again[i].score, again[i].held_out) for i, r in found.items())
