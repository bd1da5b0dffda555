"""Line-level cleaning: remove non-prose lines, then reject documents that lose too much text.

Filtering lines first preserves an article that only includes a menu or a cookie notice, while still
rejecting a page that mostly consists of them. Texts are evaluated independently, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.arrays import (
    segment_bounds,
    to_list_array,
    segment_ids,
    to_struct_array,
    run_start_mask,
    sums,
)
from tallyhouse.llm.texts import TextBatch, WordSpans, select_id_and_text, map_texts

REPEAT_WINDOW = 5
RULE_NAMES = ("punctuation", "navigation", "boilerplate")

# RE2 patterns, each matched against a single whitespace-trimmed line.
SENTENCE_END = r"[.!?…。！？।؟][\"'”’»)\]]*$"
MENU_SEPARATOR = r"[|»›•·]|\s[>/]\s"
MENU_LINE = (
    r"(?i)^(home|menu|search|next|previous|back to top|read more|skip to (main )?content"
    r"|(log|sign) ?(in|out|up)|share (this|on \w+)|contact us|about us|page \d+ of \d+)\W*$"
)
BOILERPLATE = (
    r"(?i)all rights reserved|^(copyright|©) ?(©|\(c\))? ?\d{4}|(licensed|released) under "
    r"|terms of (use|service)|(privacy|cookie) policy|uses? cookies|enable javascript"
    r"|subscribe to our|click here|lorem ipsum"
)

VERDICT_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint,
    n_repeat_words: bigint, base_failed: boolean, kept: boolean, n_punctuation_lines: bigint,
    n_navigation_lines: bigint, n_boilerplate_lines: bigint, lost_share: double, clean_text: string
>"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line-level and document-level quality filters.

    A line fails the *punctuation* rule if punctuation and symbols exceed ``max_mark_share`` of its
    characters, or if it has fewer than ``min_open_words`` words and no sentence terminator. It is
    *navigation* if it is a common menu item, or a list of items of up to ``max_entry_words`` words.
    It is *boilerplate* if it duplicates an earlier line, contains a standard notice and has at most
    ``max_notice_words`` words, or is filler: more than ``max_echo_share`` of its words, and more
    than two, repeat the preceding word.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated 5-grams. Otherwise it is kept unless the failed
    lines account for more than ``max_lost_share`` of its characters.
    """

    max_mark_share: float = 0.22
    min_open_words: int = 10
    max_entry_words: int = 3
    max_notice_words: int = 40
    max_echo_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5

    def verdict(self, text: Column | str) -> Column:
        """Apply the rules and return a struct with the fields described in :func:`clean_lines`."""
        return map_texts(self._judge, VERDICT_SCHEMA, text)

    def _judge(self, texts: TextBatch) -> pa.Array:
        line_lists = pc.split_pattern(texts.strings, "\n")
        lines = TextBatch(line_lists.flatten())
        bounds = line_lists.offsets.to_numpy()
        char_counts = lines.count_kinds()
        words_per_line = WordSpans(lines).counts
        words = WordSpans(texts)
        hashes = words.own_hashes()
        is_duplicate = _duplicate_line_mask(lines, bounds) & (words_per_line > 0)
        is_filler = _count_consecutive_repeats(hashes, words_per_line) > np.maximum(
            self.max_echo_share * words_per_line, 2
        )
        rule_masks = self._failures(
            lines, char_counts, words_per_line, is_duplicate | is_filler
        )
        line_failed = np.any(rule_masks, axis=0)

        repeat_counts = words.count_repeated(hashes, REPEAT_WINDOW)
        too_repetitive = 100 * repeat_counts > self.max_repeat_percent * words.counts
        base_failed = (words.counts < self.min_words) | too_repetitive
        total_chars = sums(char_counts["visible"], bounds)
        dropped_ratio = sums(char_counts["visible"] * line_failed, bounds) / np.maximum(
            total_chars, 1
        )
        valid_lines = lines.strings.filter(~line_failed).cast(pa.string())
        return to_struct_array(
            n_words=words.counts,
            word_chars=total_chars,
            n_symbols=sums(char_counts["symbol"], bounds),
            n_dup_lines=sums(is_duplicate, bounds),
            n_repeat_words=repeat_counts,
            base_failed=base_failed,
            kept=~base_failed & (dropped_ratio <= self.max_lost_share),
            **{
                f"n_{rule}_lines": sums(mask, bounds)
                for rule, mask in zip(RULE_NAMES, rule_masks)
            },
            lost_share=dropped_ratio,
            clean_text=pc.binary_join(
                to_list_array(segment_bounds(sums(~line_failed, bounds)), valid_lines),
                "\n",
            ),
        )

    def _failures(
        self,
        lines: TextBatch,
        char_counts: dict[str, np.ndarray],
        words_per_line: np.ndarray,
        is_redundant: np.ndarray,
    ) -> np.ndarray:
        """Return one mask of failed lines per rule in ``RULE_NAMES``. Blank lines never fail."""
        trimmed = pc.ascii_trim_whitespace(lines.strings)

        def match_lines(pattern: str, mask: np.ndarray) -> np.ndarray:
            is_match = np.zeros(len(lines), bool)
            is_match[mask] = np.asarray(
                pc.match_substring_regex(trimmed.filter(mask), pattern)
            )
            return is_match

        terminator_counts = char_counts["period"] + char_counts["exclamation"]
        # Ignore three punctuation marks so a short exclamation or quotation is not flagged as noise.
        excess_punct = (
            terminator_counts
            + char_counts["pause"]
            + char_counts["symbol"]
            + char_counts["other"]
            - 3
        )
        is_fragment = (words_per_line < self.min_open_words) & (terminator_counts == 0)
        is_noisy = excess_punct > self.max_mark_share * char_counts["visible"]
        fails_punctuation = is_noisy | (
            is_fragment & ~match_lines(SENTENCE_END, is_fragment)
        )

        separator_counts = pc.count_substring_regex(trimmed, MENU_SEPARATOR).to_numpy()
        is_list = (separator_counts > 1) & (
            words_per_line - separator_counts
            <= self.max_entry_words * (separator_counts + 1)
        )
        is_short = words_per_line <= self.max_notice_words
        is_navigation = is_list | match_lines(MENU_LINE, is_short)
        is_boilerplate = is_redundant | match_lines(BOILERPLATE, is_short)
        return np.stack([fails_punctuation, is_navigation, is_boilerplate]) & (
            words_per_line > 0
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return ``doc_id``, full-text statistics, filter results and cleaned text for each row.

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, their characters and
      the symbols ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in 5-grams that occur more than once in the text.
    - ``base_failed`` and ``kept``, as defined in :class:`LineRules`.
    - The number of lines that fail each rule, the fraction of characters removed (``lost_share``),
      and the text without those lines (``clean_text``).

    Null or empty texts have zero counts and fail. Duplicate rows and null ids pass through, other
    columns are ignored, and empty input produces empty output.
    """
    evaluated_df = select_id_and_text(docs).select(
        "doc_id", rules.verdict("text").alias("verdict")
    )
    return evaluated_df.select("doc_id", "verdict.*")


def _count_consecutive_repeats(
    hashes: np.ndarray, words_per_line: np.ndarray
) -> np.ndarray:
    """Count the words in each line that repeat the preceding word in that line."""
    is_repeat = ~(run_start_mask(hashes) | run_start_mask(segment_ids(words_per_line)))
    return sums(is_repeat, segment_bounds(words_per_line))


def _duplicate_line_mask(lines: TextBatch, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same text."""
    line_codes = lines.strings.dictionary_encode().indices.to_numpy()
    keys = segment_ids(np.diff(bounds)) * len(lines) + line_codes
    order = np.argsort(keys, kind="stable")
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ~run_start_mask(keys[order])
    return is_duplicate
