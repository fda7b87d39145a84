import numpy as np
import pytest
from pyspark.sql.functions import lit

from fieldtally.llm import quality_rules
from fieldtally.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    QualitySignal,
    evaluate_quality,
    drop_low_quality,
)
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, physical_plan, collect_rows


def test_counts_and_base_rules_match_reference(spark, draw):
    phrase = "a b c d e f g h "
    unique_words = [f"w{i} " for i in range(100)]
    texts = [
        *(
            " ".join(draw.choices(["x", "y", "\n"], k=draw.randrange(60)))
            for _ in range(60)
        ),
        *("".join(unique_words[:count]) for count in (19, 20)),
        *(
            phrase + "i " + "".join(unique_words[:count]) + phrase + "i"
            for count in (41, 42)
        ),
        "same\n \n \nsame\nsame\r\n#*$%&|<>!",
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    expected_counts = [(doc_id, *plain.text_counts(text)) for doc_id, text in rows]
    result_df = evaluate_quality(create_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        ((*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected_counts),
    )
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_outlier_thresholds_adapt_to_each_source(spark, draw, cluster_like):
    def generate_table_text() -> str:
        return generate_text(draw, 80).replace(" ", "| ", 30)

    inliers = [(i, generate_text(draw, 80), "en", "news") for i in range(90)]
    inliers += [(100 + i, generate_table_text(), "en", "tables") for i in range(20)]
    inliers += [
        (200 + i, generate_text(draw, 80).upper(), None, None) for i in range(20)
    ]
    # Sources and languages with too few documents to compute their own quartiles.
    inliers += [
        (300, generate_text(draw, 80), "en", "blog"),
        (301, generate_text(draw, 80).upper(), None, "blog"),
    ]
    inliers += [(302, generate_text(draw, 80), "xx", "blog")]
    outliers = [
        (-1, generate_table_text(), "en", "news"),
        (-2, generate_text(draw, 80).upper(), "en", "blog"),
        (-3, generate_table_text(), "xx", None),
    ]
    docs_df = create_documents_df(spark, inliers + outliers)
    rules = QualityRules(min_group_size=20)

    rejected_df = (
        evaluate_quality(docs_df, rules)
        .filter("NOT kept")
        .select("doc_id", "outlier_signals")
    )
    assert_rows_equal(
        rejected_df, [(-1, ["symbols"]), (-2, ["capitals"]), (-3, ["symbols"])]
    )
    assert_rows_equal(
        drop_low_quality(docs_df, rules), collect_rows(docs_df.filter("doc_id >= 0"))
    )


def test_merged_sketches_estimate_quartiles_within_one_percent(spark, draw):
    values = [int(draw.lognormvariate(8, 2)) + 1 for _ in range(2_000)]
    rules = QualityRules(
        fence=0,
        signals=(
            QualitySignal("ratio", "part", "whole", min_spread=0, can_be_too_low=True),
        ),
    )

    def build_sketch(subset: list[int]):
        counts_df = create_df(
            spark,
            [("en", "web", value) for value in subset],
            "lang string, source string, part long",
        )
        return quality_rules.sketch_signals(
            counts_df.withColumn("whole", lit(1)), rules
        )

    cutoffs = quality_rules.compute_adaptive_cutoffs(
        build_sketch(values[:300]).union(build_sketch(values[300:])), rules
    ).first()
    exact_quartiles = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    assert [cutoffs.lowest, cutoffs.highest] == pytest.approx(exact_quartiles, rel=0.01)


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(
    spark, written_plans
):
    result_df = evaluate_quality(create_documents_df(spark, []))
    assert result_df.count() == 0
    assert not any(
        keyword in plan
        for plan in [*written_plans, physical_plan(result_df)]
        for keyword in ("Python", "Arrow")
    )
