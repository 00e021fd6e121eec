from fixtures import fx1_pages
from sightline.operators import documents, quality
from sightline.plans.models import build_models


def _fx1_tables(spark):
    docs = documents.json_documents(documents.scan_pages(fx1_pages(spark)))
    flat = documents.flatten_observations(docs)
    obs = flat.withColumn("taxon_id", flat.taxon_id.cast("string")).selectExpr("*", "'b1' AS batch_id", "1 AS line_no")
    taxa = documents.extract_taxa(docs).selectExpr("*", "'b1' AS batch_id", "1 AS line_no")
    users = documents.extract_users(docs).selectExpr("*", "'b1' AS batch_id", "1 AS line_no")
    m = build_models(obs, taxa, users)
    return {
        "observations": m.raw_observations, "taxa": m.raw_taxa, "users": m.raw_users,
        "stg_observations": m.stg_observations, "stg_taxa": m.stg_taxa, "stg_users": m.stg_users,
        "dim_taxa": m.dim_taxa, "dim_users": m.dim_users, "fct_observations": m.fct_observations,
        "fct_observation_features": m.features(),
    }


def test_fx1_report(spark):
    report = quality.quality_report(_fx1_tables(spark), quality.DECLARED_CHECKS).collect()
    assert len(report) == 31
    failing = sorted((r.table_name, r.check_name, r.column_name, r.failures) for r in report if not r.passed)
    assert failing == [
        ("dim_taxa", "accepted_values", "rank", 1),
        ("fct_observations", "not_null", "observed_at", 1),
        ("fct_observations", "relationships", "taxon_id", 1),
        ("stg_observations", "not_null", "taxon_id", 1),
        ("stg_observations", "relationships", "taxon_id", 1),
    ]


def test_unique_and_expression(spark):
    df = spark.createDataFrame([(1, -1), (2, None), (2, 3), (3, 0)], "id bigint, n bigint")
    assert [(r.value, r.n) for r in quality.check_unique(df, "id").collect()] == [(2, 2)]
    assert [r.id for r in quality.check_expression(df, "n >= 0").collect()] == [1]
