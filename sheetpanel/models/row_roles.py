"""Content-based classification of header, region and age rows, trained on known layouts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    regexp_replace,
    when,
)

from sheetpanel.functions.cells import first_text, is_numeric_row
from sheetpanel.keys import SHEET_KEY
from sheetpanel.operators.columns import derive_once
from sheetpanel.operators.layouts import block_row_numbers
from sheetpanel.session import materialize

OTHER_ROLE = "other"

# The only columns used as model inputs.
FEATURE_COLUMNS = ["text", "has_figures"]


def predict_roles(
    releases: DataFrame, sheet_rows: DataFrame, layouts: DataFrame, from_year: int
) -> DataFrame:
    """Return `layout_role` and `predicted_role` for each row from `from_year` onward, training on prior years."""
    cells = col("cells")
    rows = materialize(
        derive_once(
            sheet_rows, text=first_text(cells), has_figures=is_numeric_row(cells)
        )
        .filter(col("text").isNotNull())
        .select(*SHEET_KEY, "row_no", *FEATURE_COLUMNS)
        .distinct()
        .join(releases.join(layouts, "year", "left_semi"), SHEET_KEY)
        .join(_layout_roles(layouts), ["year", "row_no"], "left")
        .select(
            "source_id",
            "row_no",
            "year",
            *FEATURE_COLUMNS,
            coalesce("role", lit(OTHER_ROLE)).alias("layout_role")
        )
    )
    train_df = materialize(
        rows.filter(col("year") < str(from_year))
        .groupBy(*FEATURE_COLUMNS, "layout_role")
        .count()
    )
    test_df = rows.filter(col("year") >= str(from_year))
    if train_df.isEmpty():
        predictions = test_df.withColumn("predicted_role", lit(OTHER_ROLE))
    else:
        predictions = _fit(train_df).transform(
            test_df.withColumn("tokens", _feature_tokens())
        )
    return predictions.select("source_id", "row_no", "layout_role", "predicted_role")


def _layout_roles(layouts: DataFrame) -> DataFrame:
    """Return the `role` of each row covered by a year's layouts. Precedence is header, then region, then age."""
    dataset = col("dataset")
    role = (
        when(bool_or(col("row_no") == col("header_row")), "header")
        .when(bool_or(dataset == "region"), "region")
        .when(bool_or(dataset.isin("age", "age_gender")), "age")
    )
    layout_rows = layouts.withColumn(
        "row_no", explode(array_append(block_row_numbers(), col("header_row")))
    )
    return layout_rows.groupBy("year", "row_no").agg(role.alias("role"))


def _feature_tokens() -> Column:
    """Build three feature tokens from a row's first text: the raw text, its word shape and its character classes."""
    text = shape = col("text")
    for pattern, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{N}+", "9"),
    ):
        shape = regexp_replace(shape, pattern, symbol)
    char_classes = concat_ws(",", text.rlike(r"\p{L}"), text.rlike(r"\p{N}"))
    features = {"text": text, "shape": shape, "kinds": char_classes}
    return array(
        *(
            concat_ws(":", lit(name), "has_figures", value)
            for name, value in features.items()
        )
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    """Fit Naive Bayes on hashed tokens. It trains in one pass, and the model size is independent of the data size."""
    label_indexer = StringIndexer(inputCol="layout_role", outputCol="label").fit(
        train_df
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 15),
        NaiveBayes(weightCol="count", smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_role",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(
        label_indexer.transform(train_df).withColumn("tokens", _feature_tokens())
    )
