"""A tree-structured conditional random field (CRF) over the nodes of page outlines.

Every node has one of three states. ``FRAME`` nodes are the article's ancestors. ``CONTENT`` nodes
are the article and its descendants that contain main text. ``FURNITURE`` nodes are boilerplate with
no main text. A pairwise potential links each node's state to its parent's, and is a sum of learned
weight tables, one per node feature. On a tree, one upward and one downward pass of sum-product
messages give exact marginals. Both passes run level by level over all pages of a forest at once.
"""

from dataclasses import dataclass

import numpy as np

from perplake.llm.outline import TAG_TO_GROUP, HINTS, TAG_GROUPS, TEXT_TAG, Forest

FRAME, CONTENT, FURNITURE = range(3)

# Log potentials that mask out invalid transitions, indexed by parent state and child state.
_LOG_ZERO = -np.inf
_TRANSITION_MASK = np.array([[0, 0, 0], [_LOG_ZERO, 0, 0], [_LOG_ZERO, _LOG_ZERO, 0]])

_FEATURE_VALUES = max(len(TAG_GROUPS), 1 << len(HINTS))
_FEATURE_COUNT = 14
_RATIO_BIN_EDGES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999)
_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 90, 0.3, 0.3


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with ``weights`` indexed by feature value, parent state and child state."""

    weights: np.ndarray

    def content_probabilities(self, forest: Forest) -> np.ndarray:
        scores = self.weights[node_features(forest)].sum(axis=1)
        return edge_marginals(forest, scores + _allowed_transitions(forest))[
            :, :, CONTENT
        ].sum(axis=1)


def edge_marginals(forest: Forest, log_potentials: np.ndarray) -> np.ndarray:
    """Compute the probability of each (parent state, node state) pair for every node.

    ``log_potentials`` has the same shape as the result. Roots have a virtual ``FRAME`` parent.
    """
    roots, *levels = forest.levels()
    child_messages = np.zeros(log_potentials.shape[:2])
    marginals = np.empty_like(log_potentials)
    for nodes in (*levels[::-1], roots):
        logits = log_potentials[nodes] + child_messages[nodes, None, :]
        max_logits = np.maximum(
            np.maximum(logits[..., 0], logits[..., 1]), logits[..., 2]
        )
        exp_logits = np.exp(logits - max_logits[..., None])
        normalizers = np.einsum("npc->np", exp_logits)
        marginals[nodes] = exp_logits / normalizers[..., None]
        if nodes is not roots:
            parents, child_offsets = np.unique(forest.parent[nodes], return_index=True)
            child_messages[parents] = np.add.reduceat(
                max_logits + np.log(normalizers), child_offsets
            )
    # Downward pass: these are still conditional on the parent's state, so multiply by its marginal.
    marginals[roots, FRAME + 1 :] = 0
    for nodes in levels:
        marginals[nodes] *= np.einsum("npc->nc", marginals[forest.parent[nodes]])[
            ..., None
        ]
    return marginals


def fit_tree_model(forest: Forest, is_main: np.ndarray) -> TreeModel:
    """Fit with Adam, maximizing the likelihood of the states implied by the main-text leaves."""
    states = _derive_node_states(forest, is_main)
    observed = np.zeros((len(states), 3, 3))
    parent_states = np.where(forest.parent < 0, FRAME, states[forest.parent])
    observed[np.arange(len(states)), parent_states, states] = 1

    feature_patterns, pattern_ids = np.unique(
        node_features(forest), axis=0, return_inverse=True
    )
    one_hot = np.zeros((len(feature_patterns), _FEATURE_COUNT * _FEATURE_VALUES))
    np.put_along_axis(one_hot, feature_patterns, 1, axis=1)
    transition_mask = _allowed_transitions(forest)
    weights, first_moment, second_moment = np.zeros((3, one_hot.shape[1], 9))
    for step in range(1, _STEPS + 1):
        log_potentials = (one_hot @ weights).reshape(-1, 3, 3)[
            pattern_ids
        ] + transition_mask
        residuals = (observed - edge_marginals(forest, log_potentials)).reshape(-1, 9)
        pattern_residuals = np.column_stack(
            [np.bincount(pattern_ids, column) for column in residuals.T]
        )
        gradient = one_hot.T @ pattern_residuals - _WEIGHT_DECAY * weights
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3)
        )
        weights = weights + _STEP_SIZE * (1 - step / (_STEPS + 1)) * direction
    return TreeModel(weights.reshape(-1, 3, 3))


def node_features(forest: Forest) -> np.ndarray:
    """Return each node's categorical feature values, offset into one shared index space."""
    num_nodes = len(forest.parent)
    page_ids = forest.pages()
    node_ids = np.arange(num_nodes)
    roots = np.flatnonzero(forest.parent < 0)
    parent = np.where(forest.parent < 0, node_ids, forest.parent)
    own_chars = np.fromiter(map(len, forest.texts), np.int64, num_nodes)
    is_leaf, is_headline = (
        forest.group == TAG_TO_GROUP[tag] for tag in (TEXT_TAG, "h1")
    )
    is_article = forest.group == TAG_TO_GROUP["article"]
    is_boilerplate = (forest.hints & 1 > 0) | np.isin(
        forest.group, [TAG_TO_GROUP["nav"], TAG_TO_GROUP["form"]]
    )
    has_copyright = np.fromiter(("©" in text for text in forest.texts), bool, num_nodes)
    node_stats = [
        own_chars,
        forest.link_chars,
        is_leaf,
        is_headline,
        forest.controls,
        has_copyright,
    ]
    subtree_stats = forest.subtree_sums(np.column_stack([*node_stats, is_article]))
    chars, link_chars, blocks, headlines, controls, copyrights, articles = (
        subtree_stats.T
    )

    # Prose is non-link text. Each enclosing element marked as boilerplate heavily down-weights it.
    boilerplate_depth, article_depth = forest.path_sums(
        np.column_stack([is_boilerplate, is_article])
    ).T
    prose = forest.subtree_sums(
        (own_chars - forest.link_chars) * 4096 >> np.minimum(4 * boilerplate_depth, 12)
    )
    # A boilerplate marker that encloses all of a page's prose carries no signal.
    has_prose = own_chars > forest.link_chars
    boilerplate_depth -= (
        np.minimum.reduceat(np.where(has_prose, boilerplate_depth, num_nodes), roots)[
            page_ids
        ]
        % num_nodes
    )
    is_paragraph = is_leaf | (forest.group == TAG_TO_GROUP["p"])
    child_prose = np.bincount(parent, prose * is_paragraph, num_nodes) * ~is_paragraph
    first_headline = np.minimum.reduceat(
        np.where(is_headline, node_ids, num_nodes), roots
    )[page_ids]
    _, sibling_group, sibling_counts = np.unique(
        parent * num_nodes + forest.style, return_inverse=True, return_counts=True
    )

    def bin_ratio(value: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.digitize(value / np.maximum(total, 1), _RATIO_BIN_EDGES)

    def bin_container_ratio(value: np.ndarray, total: np.ndarray) -> np.ndarray:
        # Skip paragraphs, whose ratio would only reflect the length of the article.
        return np.where(is_paragraph, 0, 1 + bin_ratio(value, total))

    headline_conditions = [
        first_headline == num_nodes,
        headlines > 0,
        node_ids < first_headline,
    ]
    article_conditions = [
        articles[roots][page_ids] == 0,
        articles > 0,
        article_depth > 0,
    ]
    features = [
        forest.group,
        forest.hints,
        is_boilerplate + 2 * (boilerplate_depth > 0),
        np.where(is_leaf, forest.group[parent], 0),
        np.digitize(chars, (1, 20, 80, 320, 1280)),
        np.digitize(blocks, (1, 2, 3, 5, 10)),
        bin_ratio(link_chars, chars),
        bin_container_ratio(prose, np.maximum.reduceat(prose, roots)[page_ids]),
        bin_container_ratio(prose, prose[parent]),
        bin_container_ratio(
            child_prose, np.maximum.reduceat(child_prose, roots)[page_ids]
        ),
        np.select(headline_conditions, [0, 1, 2], 3) + 4 * (blocks > 1),
        (sibling_counts[sibling_group] > 1) + 2 * (blocks > 1),
        (controls > 0) + 2 * (copyrights > 0),
        np.select(article_conditions, [0, 1, 2], 3) + 4 * (headlines > 0),
    ]
    return np.column_stack(features) + _FEATURE_VALUES * np.arange(_FEATURE_COUNT)


def _allowed_transitions(forest: Forest) -> np.ndarray:
    mask = np.tile(_TRANSITION_MASK, (len(forest.parent), 1, 1))
    mask[forest.group == TAG_TO_GROUP[TEXT_TAG], :, FRAME] = _LOG_ZERO
    return mask


def _derive_node_states(forest: Forest, is_main: np.ndarray) -> np.ndarray:
    """Label nodes. The article is the lowest element with all main text; its ancestors are ``FRAME``."""
    main_counts = forest.subtree_sums(is_main)
    states = np.where(main_counts > 0, CONTENT, FURNITURE)
    contains_all_main = (main_counts > 0) & (
        main_counts == main_counts[forest.parent < 0][forest.pages()]
    )
    states[forest.parent[contains_all_main & ~is_main & (forest.parent >= 0)]] = FRAME
    return states
