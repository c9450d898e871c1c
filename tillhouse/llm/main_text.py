"""Main content extraction from web pages using tag-path ratios (based on Wu et al., 2013).

Article blocks tend to share a tag path that contains long, punctuated text. Text length and
punctuation counts are summed per path, smoothed over adjacent blocks and combined into one score.
Paths above a threshold locate the article, which is extracted with its headings, lists and quotes.
Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm.frames import nest_columns, unnest_columns
from tillhouse.llm.html_blocks import Block, Element, parse_blocks

_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،।]")
_NEIGHBOUR_WEIGHT = 0.5
_FOREIGN_NEIGHBOUR_WEIGHT = 0.05
# Weight multiplier for blocks inside an article element, applied again right after the headline.
_PROMINENCE_BOOST = 6
_LEAD_IN_BLOCKS = 4


def extract_main_text(pages: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Add ``text``: the article blocks extracted from the full ``html``, joined by single spaces.

    A path is content if it scores at least ``threshold`` times the top score; ties between page
    regions go to the first. Null or empty pages, and pages with only links and boilerplate, yield
    an empty string. Malformed or truncated markup is parsed on a best-effort basis, with no length
    or depth limit. All rows are preserved, including duplicates, and an existing ``text`` column is
    overwritten.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py() or "", threshold) for html in htmls), pa.string()
        )

    text = arrow_udf(extract, "string")(col("html").cast("string"))
    return unnest_columns(nest_columns(pages, text=text), ["text"])


def main_text(html: str, threshold: float = 0.25) -> str:
    """Extract the article text from a single HTML page."""
    blocks = parse_blocks(html)
    prominence = _prominence_weights(blocks)
    scores = _path_scores(blocks, prominence)
    min_score = threshold * max(scores.values(), default=0)
    is_content = [
        scores[block.element.path] >= min_score and _is_content_candidate(block)
        for block in blocks
    ]
    if not any(is_content):
        return ""

    region = _find_content_region(
        blocks, [weight * selected for weight, selected in zip(prominence, is_content)]
    )
    keep_mask = [
        (block.element.holder in region or block.element.frame in region)
        and (selected or _is_prose(block))
        for block, selected in zip(blocks, is_content)
    ]
    first = keep_mask.index(True)
    end = len(keep_mask) - keep_mask[::-1].index(True)
    start = _find_headline_index(blocks, first)
    keep_mask[start] = True
    for i in range(start, end):
        keep_mask[i] |= is_content[i]
    return " ".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _path_scores(blocks: list[Block], prominence: list[int]) -> dict[int, float]:
    """Score each path by the geometric mean of its smoothed text and punctuation ratios.

    Each ratio divides the path's total by the square root of its block count. This is a compromise
    between the sum, which favours long menus, and the mean, which favours a single long notice.
    """
    paths = [block.element.path for block in blocks]
    block_counts = Counter(paths)
    text_ratios = Counter()
    punctuation_ratios = Counter()
    for path, block in zip(paths, blocks):
        scale = block.plain / len(block.text) / math.sqrt(block_counts[path])
        text_ratios[path] += len(block.text) * scale
        punctuation_ratios[path] += len(_PUNCTUATION.findall(block.text)) * scale

    scores = defaultdict(float)
    for i, (path, block) in enumerate(zip(paths, blocks)):
        total_weight = 1.0
        length = text_ratios[path]
        punctuation = punctuation_ratios[path]
        for neighbour in (*blocks[max(i - 1, 0) : i], *blocks[i + 1 : i + 2]):
            same_container_path = (
                neighbour.element.holder.path == block.element.holder.path
            )
            weight = (
                _NEIGHBOUR_WEIGHT if same_container_path else _FOREIGN_NEIGHBOUR_WEIGHT
            )
            total_weight += weight
            length += weight * text_ratios[neighbour.element.path]
            punctuation += weight * punctuation_ratios[neighbour.element.path]
        block_score = math.sqrt(
            length / total_weight * (1 + punctuation / total_weight)
        )
        scores[path] += block_score * prominence[i] / block_counts[path]
    return scores


def _prominence_weights(blocks: list[Block]) -> list[int]:
    """Return block weights that boost article elements and groups at or just after the headline."""
    h1_indices = [
        i for i, block in enumerate(blocks) if block.element.tag == "h1" and block.plain
    ]
    headline_index = min(
        h1_indices, key=lambda i: blocks[i].element.header, default=len(blocks)
    )
    groups = _parts(blocks)
    headline_groups = groups[headline_index : headline_index + 2]
    return [
        _PROMINENCE_BOOST ** (bool(block.element.article) + (group in headline_groups))
        * (not block.element.header)
        for block, group in zip(blocks, groups)
    ]


def _parts(blocks: list[Block]) -> list[Hashable]:
    """Return a grouping key per block: its container, or a key shared by sibling containers.

    Siblings with the same path are grouped if they have a class, id or role, are in an article, are
    sections, or each wrap a single block. Others stay separate because they may be layout columns.
    """
    containers = [block.element.holder for block in blocks]
    block_counts = Counter(containers)
    return [
        (
            (node.parent, node.path)
            if node.named
            or node.article
            or node.tag == "section"
            or (block_counts[node] == 1 and node.tag != "td")
            else node
        )
        for node in containers
    ]


def _find_content_region(blocks: list[Block], weights: list[int]) -> set[Element]:
    """Return the containers in the highest-scoring group and their enclosing article elements."""
    groups, group_scores = _parts(blocks), Counter()
    for block, group, weight in zip(blocks, groups, weights):
        group_scores[group] += block.plain * weight
    best = max(group_scores, key=group_scores.get)
    containers = {
        block.element.holder for block, group in zip(blocks, groups) if group == best
    }
    return containers | {
        container.article for container in containers if container.article
    }


def _find_headline_index(blocks: list[Block], first: int) -> int:
    """Return the index of the headline shortly before block ``first``, or ``first`` if none."""
    for i in range(first, max(first - _LEAD_IN_BLOCKS, -1), -1):
        block = blocks[i]
        if block.element.tag in ("h1", "h2") and block.plain:
            return i if block.element.tag == "h1" or i == first - 1 else first
    return first


def _is_content_candidate(block: Block) -> bool:
    return not block.element.header and 5 * block.plain > len(block.text)


def _is_prose(block: Block) -> bool:
    has_low_link_density = 2 * block.plain > len(block.text)
    return not block.element.header and (
        block.element.tag == "h1" or has_low_link_density
    )
