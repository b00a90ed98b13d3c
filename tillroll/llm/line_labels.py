"""A linear-chain conditional random field that labels the lines of a text as content or boilerplate."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import segment_sums
from tillroll.llm.descent import minimise_adam
from tillroll.llm.words import TokenizedTexts

CONTENT, BOILERPLATE, UNKNOWN = 0, 1, -1

# Words typical of menus, banners and footers.
CUE_WORDS = (
    "advertisement click cookie cookies copyright javascript license licensed login logout menu newsletter "
    "privacy reserved rights sitemap subscribe terms unsubscribe ©"
).split()
SENTENCE_ENDS = ".!?…\"'”’)。！？।؟"

# Feature weights before training; positive values indicate boilerplate. The first seven are fractions of words.
RULE_WEIGHTS = {
    "symbols": 6.0,
    "capitals": 5.0,
    "titled": 1.5,
    "not_alphabetic": 4.0,
    "stutters": 6.0,
    "repeated": 1.0,
    "cues": 15.0,
    "log_words": -0.5,
    "few_words": 1.0,
    "no_sentence_end": 1.5,
    "duplicate": 1.5,
    "first_or_last": 0.25,
    "constant": -1.5,
}
# Adjacent lines tend to have the same label.
RULE_TRANSITIONS = ((0.5, 0.0), (0.0, 0.5))


@dataclass(frozen=True)
class LineLabeller:
    """A CRF scoring ``features @ weights`` per boilerplate line, plus ``transitions[previous, next]`` per step."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence of lines between consecutive ``offsets``. Ties resolve to content."""
        scores = (features * self.weights).sum(axis=1).tolist()
        labels = []
        (stay_content, to_boilerplate), (to_content, stay_boilerplate) = (
            self.transitions.tolist()
        )
        for start, end in pairwise(offsets.tolist()):
            # With two labels, the trellis is one value per line: the margin of the best path ending in boilerplate.
            margins = scores[start:end]
            for i in range(1, len(margins)):
                margins[i] += max(
                    to_boilerplate, margins[i - 1] + stay_boilerplate
                ) - max(stay_content, margins[i - 1] + to_content)
            path, transition_margin = [], 0.0
            for margin in reversed(margins):
                path.append(margin + transition_margin > 0)
                transition_margin = (
                    stay_boilerplate - to_boilerplate
                    if path[-1]
                    else to_content - stay_content
                )
            labels.extend(reversed(path))
        return np.array(labels, np.int8)

    def refit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        penalty: float = 1.0,
    ) -> LineLabeller:
        """Maximise the likelihood of ``labels``, marginalising ``UNKNOWN`` ones, with a prior centred on this model."""
        prior = np.append(self.weights, self.transitions)
        label_mask = np.where(labels[:, None] == [BOILERPLATE, CONTENT], -np.inf, 0.0)

        def build_model(params: np.ndarray) -> LineLabeller:
            return LineLabeller(params[:-4], params[-4:].reshape(2, 2))

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            expected, observed = (
                build_model(params).expected_counts(features, offsets, mask)
                for mask in (0.0, label_mask)
            )
            return expected - observed + penalty * (params - prior)

        return build_model(minimise_adam(compute_gradient, prior, steps=60, rate=0.15))

    def expected_counts(
        self, features: np.ndarray, offsets: np.ndarray, label_mask: np.ndarray | float
    ) -> np.ndarray:
        """Compute expected feature sums and transition counts with forward-backward, vectorised over all texts."""
        potentials = np.outer(features @ self.weights, [0, 1]) + label_mask
        starts, sizes = offsets[:-1], np.diff(offsets)
        lines_by_step = [
            starts[sizes > step] + step for step in range(1, sizes.max(initial=0))
        ]
        forward = potentials.copy()
        backward = np.zeros_like(potentials)
        for lines in lines_by_step:
            path_scores = forward[lines - 1, :, None] + self.transitions
            forward[lines] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for lines in reversed(lines_by_step):
            path_scores = (
                self.transitions + (potentials[lines] + backward[lines])[:, None]
            )
            backward[lines - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )

        backward -= np.logaddexp(*(forward + backward).T)[:, None]
        non_first = np.concatenate([starts[:0], *lines_by_step])
        pair_marginals = np.exp(
            forward[non_first - 1, :, None]
            + self.transitions
            + (potentials + backward)[non_first, None]
        )
        return np.append(
            np.exp(forward + backward)[:, BOILERPLATE] @ features,
            pair_marginals.sum(axis=0),
        )


RULE_BASED_LABELLER = LineLabeller(
    np.array(list(RULE_WEIGHTS.values())), np.array(RULE_TRANSITIONS)
)


class LineBatch:
    """A batch's lines with at least one word: their line ``numbers``, total word length (``chars``) and ``features``.

    ``edges`` holds the offsets that delimit each text. ``duplicate`` flags repeats of an earlier line in the same text.
    """

    def __init__(self, words: TokenizedTexts) -> None:
        word_counts = np.diff(words.line_bounds)
        non_empty = np.flatnonzero(word_counts)
        self.edges = np.searchsorted(non_empty, words.text_lines)
        text_idx = np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))
        self.numbers = non_empty - words.text_lines[text_idx]
        self.chars = segment_sums(words.lengths, words.line_bounds)[non_empty]

        line_codes = words.lines.dictionary_encode().indices.to_numpy()[non_empty]
        self.duplicate = np.ones(len(non_empty), bool)
        self.duplicate[
            np.unique(text_idx * len(words.lines) + line_codes, return_index=True)[1]
        ] = False

        flags = {
            **words.traits(),
            "cues": words.each(pc.is_in(words.plain_vocabulary, pa.array(CUE_WORDS))),
        }
        last_words = words.vocabulary.take(
            words.ids[words.line_bounds[non_empty + 1] - 1]
        )
        ends_sentence = pc.is_in(
            pc.utf8_slice_codeunits(last_words, -1), pa.array(list(SENTENCE_ENDS))
        )
        line_idx, word_counts = np.arange(len(non_empty)), word_counts[non_empty]
        features = {
            **{
                name: segment_sums(flag, words.line_bounds)[non_empty] / word_counts
                for name, flag in flags.items()
            },
            # Cap the word count at about a paragraph; additional words carry no extra signal.
            "log_words": np.log(np.minimum(word_counts, 50)),
            "few_words": word_counts < 4,
            "no_sentence_end": ~np.asarray(ends_sentence),
            "duplicate": self.duplicate,
            "first_or_last": (line_idx == self.edges[text_idx])
            | (line_idx == self.edges[text_idx + 1] - 1),
            "constant": np.ones(len(non_empty)),
        }
        self.features = np.column_stack([features[name] for name in RULE_WEIGHTS])
