"""Extract the main text of web pages with a conditional random field over their blocks."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.crf import ChainModel, fit_chain
from quarry.llm.html_blocks import Block, leaf_blocks
from quarry.llm.labelled_pages import MAIN, labelled_pages
from quarry.sources.tables import read_table

TRAINING_PAGES = 800
KEPT_PATHS = 50_000


def path_features(path: tuple[str, ...]) -> list[str]:
    """Tags around a block, the words that name them, and the innermost tag."""
    names = {f"{'in' if n else 'tag'} {word}" for element in path for n, word in enumerate(element.split())}
    return sorted(names) + [f"leaf {path[-1].split()[0] if path else ''}"]


def text_features(block: Block) -> list[str]:
    length = len(block.text)
    return [
        f"length {min(length.bit_length(), 10)}",
        f"links {min(4, 5 * block.linked // length)}",
        "sentence" if block.text[-1] in ".!?…:;\"'»”" else "no sentence",
    ]


@lru_cache(maxsize=1)
def page_model(training_pages: int = TRAINING_PAGES) -> ChainModel:
    """A model fitted on ``training_pages`` labelled pages; takes a few seconds once per process."""
    chains = []
    for page in labelled_pages(training_pages):
        blocks = leaf_blocks(page)
        labels = [int(b.text.startswith(MAIN)) for b in blocks]
        plain = [Block(b.text.removeprefix(MAIN), b.path, b.linked) for b in blocks]
        chains.append(([path_features(b.path) + text_features(b) for b in plain], labels))
    return fit_chain(chains)


class Extractor:
    def __init__(self, model: ChainModel) -> None:
        self.model = model
        self.paths: dict[tuple[str, ...], float] = {}

    def path_score(self, path: tuple[str, ...]) -> float:
        if path not in self.paths:
            if len(self.paths) >= KEPT_PATHS:
                self.paths.clear()
            self.paths[path] = sum(self.model.weights.get(f, 0.0) for f in path_features(path))
        return self.paths[path]

    def main_text(self, html: str) -> str:
        blocks = leaf_blocks(html)
        weights = self.model.weights
        scores = [self.path_score(b.path) + sum(weights.get(f, 0.0) for f in text_features(b)) for b in blocks]
        return "\n".join(b.text for b, main in zip(blocks, self.model.decode(scores)) if main)


def main_text_column(html: Column, model: ChainModel) -> Column:
    """Main text of an HTML column, its blocks joined by line breaks.

    Scripts, styles, menus, notices, adverts, forms, footers and reader comments are left out.
    Null and empty pages and pages without main text give the empty string; broken markup is
    read as far as it goes.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        extractor = Extractor(model)
        return pa.array([extractor.main_text(p.as_py() or "") for p in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page: page_id, url, text, n_chars."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text_column(F.col("html"), page_model()).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
