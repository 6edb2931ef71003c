"""Extract the main text of web pages by classifying text blocks with a decision tree.

Based on Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features" (WSDM
2010). A page is parsed into a flat list of blocks, and each block is classified by its own word count
and link density and those of its two neighbours. These features cannot distinguish user comments from
article paragraphs, so the tree also uses features derived from the markup.

Only the HTML parser runs in Python. The features and the tree are Spark expressions over each page's
array of blocks, identical for training and inference, and require no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.functions.columns import evaluate_once, zero_if_null
from feedflow.llm.decision_tree import Tree, predict_tree, fit_tree
from feedflow.llm.documents import temp_column_name, sanitize_text
from feedflow.llm.html_blocks import extract_text_blocks
from feedflow.llm.tasks import ColumnBatch, compute_per_text

# Prefix that labels each main text block in the bundled training pages.
_MAIN_TEXT_MARKER = "¶"

_PAGE_SCHEMA = """
    marks_article boolean,
    blocks array<struct<
        text string, words int, link_density double,
        is_heading boolean, in_article boolean, in_margin boolean
    >>
"""
_MARKUP_FEATURES = ("in_margin", "in_article", "beside_article")


def labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the small synthetic dataset of `html` and `main_text` bundled with the library."""
    page_files = sorted(
        (files(__package__) / "labelled_pages").iterdir(), key=lambda file: file.name
    )
    annotated_pages = [file.read_text(encoding="utf-8") for file in page_files]
    main_texts = [
        "\n".join(
            block.text[1:]
            for block in extract_text_blocks(page)
            if block.text[0] == _MAIN_TEXT_MARKER
        )
        for page in annotated_pages
    ]
    pages = [page.replace(_MAIN_TEXT_MARKER, "") for page in annotated_pages]
    return spark.createDataFrame(pa.table({"html": pages, "main_text": main_texts}))


@dataclass(frozen=True)
class MainTextExtractor:
    """Removes boilerplate by keeping the blocks that a decision tree classifies as main text."""

    tree: Tree

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        max_samples: int = 100_000,
        max_depth: int = 7,
        min_samples_leaf: int = 5,
    ) -> MainTextExtractor:
        """Fit on pages whose `main_text` lists the blocks of their `html` to keep, one per line.

        Each block yields two training examples, one with its markup features zeroed, so the tree also
        handles pages without semantic markup. At most `max_samples` examples are used, sampled by hash.
        """

        def build_example(block: Column, index: Column) -> Column:
            is_main = F.array_contains(
                F.split(sanitize_text("main_text"), "\n"), block["text"]
            )
            features = _block_features(F.col("page"), index)
            feature_columns = (value.alias(name) for name, value in features.items())
            return F.struct(
                *feature_columns, is_main.alias("is_main"), block["text"].alias("text")
            )

        parsed_df = labelled_df.select(
            "main_text", evaluate_once(_parsed(labelled_df)).alias("page")
        )
        blocks_df = parsed_df.select(
            F.inline(F.transform("page.blocks", build_example))
        )
        augmented_df = blocks_df.withColumn("trust", F.explode(F.lit([0.0, 1.0])))
        augmented_df = augmented_df.withColumns(
            {name: F.col(name) * F.col("trust") for name in _MARKUP_FEATURES}
        )
        sampled_df = augmented_df.orderBy(F.xxhash64(*augmented_df.columns)).limit(
            max_samples
        )
        table = sampled_df.drop("text", "trust").toArrow()
        columns = {name: table[name].to_numpy() for name in table.column_names}
        labels = columns.pop("is_main")
        return cls(
            fit_tree(
                columns, labels, max_depth, min_samples_leaf, first=_MARKUP_FEATURES
            )
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a `text` column with the main text blocks of each row's `html`, in order and one per line.

        The text is empty if the page is null or has no main text. Rows are processed independently,
        and duplicate rows and blocks are preserved.
        """
        temp_name = temp_column_name(pages)
        page = F.col(temp_name)
        main_blocks = F.filter(
            page["blocks"],
            lambda _, index: predict_tree(self.tree, _block_features(page, index)),
        )
        parsed_df = pages.withColumn(temp_name, evaluate_once(_parsed(pages)))
        return parsed_df.withColumn(
            "text", F.array_join(main_blocks["text"], "\n")
        ).drop(temp_name)


def _parsed(pages: DataFrame) -> Column:
    return compute_per_text(
        pages.sparkSession, sanitize_text("html"), _parse_batch, _PAGE_SCHEMA
    )


def _parse_batch(pages: pa.Array) -> ColumnBatch:
    parsed_pages = [extract_text_blocks(html) for html in pages.to_pylist()]
    has_article = [
        any(block.in_article and not block.in_margin for block in page)
        for page in parsed_pages
    ]
    return {"marks_article": has_article, "blocks": parsed_pages}


def _block_features(page: Column, index: Column) -> dict[str, Column]:
    """Return the feature columns for the block at `index`. Features of a missing neighbour are zero."""
    prev_block, block, next_block = (
        F.get(page["blocks"], index + offset) for offset in (-1, 0, 1)
    )
    features = {
        "in_margin": block["in_margin"],
        "in_article": block["in_article"],
        "beside_article": page["marks_article"] & ~block["in_article"],
        "link_density": block["link_density"],
        "words": block["words"],
        "previous_link_density": prev_block["link_density"],
        "previous_words": prev_block["words"],
        "next_link_density": next_block["link_density"],
        "next_words": next_block["words"],
        "is_heading": block["is_heading"],
    }
    return {
        name: zero_if_null(value.cast("double")) for name, value in features.items()
    }
