"""Extracts the main text of web pages with two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop word density.
The second pass labels short or otherwise ambiguous blocks from the nearest classified block on each
side. Semantic markup is used where available: menus, ads and similar boilerplate are removed up
front, and the boundaries of an ``<article>`` count as content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartpulse.llm.blocks import with_block_columns
from cartpulse.llm.columns import sanitize_text
from cartpulse.llm.corpus import read_table
from cartpulse.llm.html_blocks import (
    IN_ARTICLE,
    UNMARKED,
    Block,
    SiblingGroup,
    split_blocks,
)

# The most frequent function words of each language.
STOP_WORDS = {
    "en": """a about all an and are as at be been but by can for from had has have he her his i if
        in is it its not of on or she so that the their there they this to was we were which who
        will with would you""",
    "de": """als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat
        ich im in ist mit nach nicht sich sie sind und von war werden wie wird zu""",
    "es": """a al como con de del el en es esta ha la las lo los más no o para pero por que se su
        sus un una y""",
    "fr": """à au avec ce dans de des du elle en est et il je la le les mais ne nous on ou par pas
        plus pour que qui se son sont sur un une vous""",
}

# Headings that start a comments section, in the same languages.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:readers?'?|user|all) )?"
    r"(?:comments?|responses|replies|(?:leser)?kommentare|comentarios|commentaires)[\W\d]*",
    re.IGNORECASE,
)

CONTENT = "content"
BOILERPLATE = "boilerplate"
AMBIGUOUS = "ambiguous"
_PUNCTUATION = ".,;:!?\"'()«»¿¡“”"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    min_stop_share: float = 0.18
    max_link_share: float = 0.3
    max_link_share_in_article: float = 0.6
    stop_words: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())

    def label(self, block: Block, in_article: bool) -> str:
        """Classify a block in isolation. Long prose is content; link-heavy text is boilerplate."""
        length = len(block.text)
        max_link_density = (
            self.max_link_share_in_article if in_article else self.max_link_share
        )
        if block.link_chars > max_link_density * length or (
            not in_article and "©" in block.text
        ):
            return BOILERPLATE
        if length < (self.short_length if in_article else self.long_length):
            return AMBIGUOUS
        words = [word.strip(_PUNCTUATION) for word in block.text.lower().split(" ")]
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        return CONTENT if stop_word_density >= self.min_stop_share else AMBIGUOUS


def extract_main_text(
    page: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return the text of a page's content blocks, in order and joined by single spaces."""
    blocks = _truncate_at_comments(_remove_boilerplate(split_blocks(page)), thresholds)
    mark = _select_article_mark(blocks)
    blocks, in_article = [
        b for b in blocks if b.setting.mark >= mark
    ], mark == IN_ARTICLE
    labels = [thresholds.label(block, in_article) for block in blocks]
    if not in_article:
        labels = _promote_longest_sibling_group(blocks, labels, thresholds)
    content_mask = _classify_by_context(blocks, labels, in_article)
    return " ".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _remove_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop blocks marked as boilerplate and blocks in ambiguous articles.

    The first ambiguous article with an ``<h1>`` is kept if no unambiguous article or ``<h1>`` remains.
    """
    title_contexts = [block.setting for block in blocks if block.series.tag == "h1"]
    main_article_id = next(
        (
            context.doubtful_article
            for context in title_contexts
            if context.doubtful_article
        ),
        0,
    )
    blocks = [block for block in blocks if not block.setting.is_furniture]
    unambiguous = [block for block in blocks if not block.setting.doubtful_article]
    if any(
        block.setting.mark == IN_ARTICLE or block.series.tag == "h1"
        for block in unambiguous
    ):
        return unambiguous
    return [
        block
        for block in blocks
        if block.setting.doubtful_article in (0, main_article_id)
    ]


def _truncate_at_comments(
    blocks: list[Block], thresholds: BlockThresholds
) -> list[Block]:
    """Truncate the blocks at the first comments heading preceded by enough non-link text."""
    non_link_chars = 0
    for index, block in enumerate(blocks):
        is_candidate = (
            block.setting.is_heading and non_link_chars >= thresholds.short_length
        )
        if is_candidate and _COMMENTS_HEADING_PATTERN.fullmatch(block.text):
            return blocks[:index]
        non_link_chars += len(block.text) - block.link_chars
    return blocks


def _select_article_mark(blocks: Sequence[Block]) -> int:
    """Return the strongest mark covering over 25% of the non-link text, which rules out teasers."""
    chars_by_mark: Counter[int] = Counter()
    for block in blocks:
        chars_by_mark[block.setting.mark] += len(block.text) - block.link_chars
    marks = sorted(chars_by_mark, reverse=True)
    cumulative_chars = accumulate(chars_by_mark[mark] for mark in marks)
    return next(
        (
            mark
            for mark, size in zip(marks, cumulative_chars)
            if 4 * size > chars_by_mark.total()
        ),
        UNMARKED,
    )


def _promote_longest_sibling_group(
    blocks: list[Block], labels: list[str], thresholds: BlockThresholds
) -> list[str]:
    """Relabel the ambiguous blocks of the longest sibling group as content.

    This is a fallback for short or atypical articles. It applies only if the group has at least
    ``short_length`` characters and no block already labeled as content.
    """
    chars_by_group: Counter[SiblingGroup] = Counter()
    for block, label in zip(blocks, labels):
        chars_by_group[block.series] += len(block.text) * (label != BOILERPLATE)
    to_promote = {
        group
        for group, size in chars_by_group.most_common(1)
        if size >= thresholds.short_length
    }
    to_promote -= {
        block.series for block, label in zip(blocks, labels) if label == CONTENT
    }
    return [
        CONTENT if label == AMBIGUOUS and block.series in to_promote else label
        for block, label in zip(blocks, labels)
    ]


def _forward_fill_labels(labels: Sequence[str], edge_label: str) -> list[str]:
    """Replace each ambiguous label with the last unambiguous one, starting from ``edge_label``."""
    filled = accumulate(
        labels,
        lambda prev, label: prev if label == AMBIGUOUS else label,
        initial=edge_label,
    )
    return list(filled)[1:]


def _classify_by_context(
    blocks: Sequence[Block], labels: Sequence[str], in_article: bool
) -> list[bool]:
    """Run the second pass: return a content mask based on each block's nearest classified neighbors.

    If the two neighbors disagree, a block is content if it is inside an ``<article>``, shares a
    sibling group with a content block, or is a heading immediately before content.
    """
    edge_label = CONTENT if in_article else BOILERPLATE
    prev_labels = _forward_fill_labels(labels, edge_label)
    next_labels = _forward_fill_labels(labels[::-1], edge_label)[::-1]
    content_groups = {
        block.series for block, label in zip(blocks, labels) if label == CONTENT
    }
    content_mask = [False] * (len(blocks) + 1)
    for index, block in reversed(list(enumerate(blocks))):
        if prev_labels[index] == next_labels[index]:
            content_mask[index] = prev_labels[index] == CONTENT
        else:
            is_content_heading = block.setting.is_heading and content_mask[index + 1]
            content_mask[index] = (
                in_article or block.series in content_groups or is_content_heading
            )
    return content_mask[:-1]


def with_main_text(
    pages_df: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add the main ``text`` extracted from ``html`` and its length ``n_chars``, without a shuffle.

    Character references are decoded and whitespace is collapsed to single spaces. A page that is
    null, empty or has no content yields an empty string. Rows are processed independently and in
    full, regardless of other columns or length, so duplicate rows get equal texts and empty input
    produces empty output. Output columns replace existing columns with the same names.
    """

    def extract_texts(pages: pa.Array) -> list[list[str]]:
        return [[extract_main_text(page, thresholds) for page in pages.to_pylist()]]

    extracted_df = with_block_columns(
        pages_df, [sanitize_text("html")], extract_texts, "text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, excluding menus, ads, comments and markup."""
    pages_df = read_table(spark, data_dir, "pages")
    return with_main_text(pages_df).select("page_id", "url", "text", "n_chars")
