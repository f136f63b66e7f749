"""Extraction of tokens and main content from a single parsed page."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Set

from panelcast.llm.html_markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LAYOUT_TAGS,
    MarkupHint,
)
from panelcast.llm.html_page import Block, Page, Role

# An element with more than this fraction of the enclosing text is assumed to contain the article.
DOMINANT_TEXT_RATIO = 0.6
# A role's blocks are treated as a menu if their link density exceeds this threshold.
MENU_LINK_DENSITY = 0.7
# Maximum length of the byline (a name or a date) that starts a user comment.
BYLINE_CHARS = 60
# Minimum length for a headline's paragraphs to count as an article rather than a tagline or teaser.
ARTICLE_CHARS = 200


def _block_weight(block: Block) -> int:
    return max(1, len(block.text) - block.linked)


def _role_weights(page: Page, blocks: Iterable[Block]) -> Counter[Role]:
    """Count the non-link characters of ``blocks`` in each role's subtree."""
    weights = Counter()
    for block in blocks:
        weights[block.role] += _block_weight(block)
    for role in reversed(page.roles[1:]):
        weights[role.parent] += weights[role]
    return weights


def _headline_weights(page: Page, blocks: Iterable[Block]) -> Counter[Role]:
    return _role_weights(page, (block for block in blocks if block.role.tag == "h1"))


def _with_descendants(page: Page, roles: Iterable[Role]) -> set[Role]:
    subtree_roles = set(roles)
    for role in page.roles:
        if role.parent in subtree_roles:
            subtree_roles.add(role)
    return subtree_roles


def _find_byline_records(page: Page, blocks: list[Block]) -> list[Role]:
    """Find containers and list items that start with a byline and have text in another element."""
    first_index, field_counts = {}, Counter()
    for index, block in enumerate(blocks):
        first_index.setdefault(block.role, index)
        field_counts[block.role] = int(block.role.tag not in HEADING_TAGS)
    records = []
    for role in reversed(page.roles[1:]):
        if role not in first_index:
            continue
        first_index[role.parent] = min(
            first_index[role], first_index.get(role.parent, len(blocks))
        )
        field_counts[role.parent] += field_counts[role]
        first_block = blocks[first_index[role]]
        has_byline = (
            first_block.role.tag not in HEADING_TAGS
            and len(first_block.text) <= BYLINE_CHARS
        )
        if (
            has_byline
            and field_counts[role] > 1
            and (role.tag in CONTAINER_TAGS or role.tag == "li")
        ):
            records.append(role)
    return records


def _remove_user_comments(page: Page, blocks: list[Block]) -> list[Block]:
    """Remove user comments that have no markup hint, even if they are longer than the article.

    Comments are detected structurally: sibling records with bylines, at least two of which share a
    layout, after the container that holds the headline and its paragraphs.
    """
    headline_weights = _headline_weights(page, blocks)
    paragraph_weights = _role_weights(
        page, (block for block in blocks if block.role.tag == "p")
    )
    candidates = [
        role
        for role in page.roles
        if headline_weights[role] and paragraph_weights[role] >= ARTICLE_CHARS
    ]
    if not candidates:
        return blocks
    article_roles = _with_descendants(page, candidates[-1:])
    article_end = 1 + max(
        index for index, block in enumerate(blocks) if block.role in article_roles
    )

    records = _find_byline_records(page, blocks[article_end:])
    layout_counts = defaultdict(Counter)
    for role in records:
        layout_counts[role.parent, role.signature][tuple(role.children)] += role.count
    threads = {
        thread for thread, counts in layout_counts.items() if max(counts.values()) > 1
    }
    comment_roles = _with_descendants(
        page, (r for r in records if (r.parent, r.signature) in threads)
    )
    return blocks[:article_end] + [
        block for block in blocks[article_end:] if block.role not in comment_roles
    ]


def _remove_menus(blocks: list[Block]) -> list[Block]:
    excess_link_chars = Counter()
    for block in blocks:
        if block.role.tag != "p" and block.role.tag not in HEADING_TAGS:
            excess_link_chars[block.role] += block.linked - MENU_LINK_DENSITY * len(
                block.text
            )
    return [block for block in blocks if excess_link_chars[block.role] <= 0]


def select_eligible_blocks(page: Page) -> tuple[list[Block], MarkupHint]:
    """Return the blocks not excluded as boilerplate, and the markup hint of their region.

    A form tag or boilerplate class name does not exclude a page-level wrapper, identified by
    containing the headline and most of the text. A nested article is treated as a user comment.
    """
    weights = _role_weights(page, page.blocks)
    headline_weights = _headline_weights(page, page.blocks)
    root = page.roles[0]
    regions = {root: MarkupHint.NONE}
    for role in page.roles[1:]:
        hint, parent_hint = role.mark, regions[role.parent]
        if hint is MarkupHint.LIKELY_SURROUNDING:
            is_page_wrapper = (
                headline_weights[role]
                and weights[role] > DOMINANT_TEXT_RATIO * weights[root]
            )
            hint = MarkupHint.NONE if is_page_wrapper else MarkupHint.SURROUNDING
        elif hint is MarkupHint.HEADER:
            hint = (
                MarkupHint.SURROUNDING
                if parent_hint is MarkupHint.NONE
                else MarkupHint.NONE
            )
        elif hint is parent_hint is MarkupHint.ARTICLE:
            hint = MarkupHint.SURROUNDING
        regions[role] = (
            parent_hint
            if hint is MarkupHint.NONE or parent_hint is MarkupHint.SURROUNDING
            else hint
        )
    present_hints = set(regions.values())
    content_hint = next(
        hint
        for hint in (MarkupHint.ARTICLE, MarkupHint.MAIN, MarkupHint.NONE)
        if hint in present_hints
    )
    blocks = [block for block in page.blocks if regions[block.role] is content_hint]
    if content_hint is not MarkupHint.ARTICLE:
        blocks = _remove_user_comments(page, blocks)
    return _remove_menus(blocks), content_hint


def extract_page_tokens(
    page: Page,
) -> list[tuple[int, int | None, int, bool, int, int]]:
    """Return ``(token, parent_token, depth, is_text, occurrences, weight)`` for each role and each
    distinct eligible block, where ``weight`` counts the non-link characters it covers.
    """
    blocks, _ = select_eligible_blocks(page)
    weights = _role_weights(page, blocks)
    element_rows = [
        (r.token, r.parent and r.parent.token, r.depth, False, r.count, weights[r])
        for r in page.roles
    ]
    text_rows = [
        (
            block.token,
            block.role.token,
            block.role.depth + 1,
            True,
            count,
            count * _block_weight(block),
        )
        for block, count in Counter(blocks).items()
    ]
    return element_rows + text_rows


def extract_main_text(
    page: Page,
    template_tokens: Set[int],
    main_path: Set[int],
    layout_path: Set[int] = frozenset(),
) -> str:
    """Extract the text of the page's main content slot, using its host's template.

    ``template_tokens`` holds the tokens of the template's static text, and ``main_path`` those of
    the elements leading to its main slot. Both are empty for a host without a template. Within a
    marked-up article, static text that shares a container with other text is kept, such as a
    recurring subheading. For hosts with several layouts, ``layout_path`` leads to the main slot of
    this page's layout.
    """
    blocks, content_hint = select_eligible_blocks(page)
    content_blocks = [block for block in blocks if block.token not in template_tokens]
    if content_hint is MarkupHint.ARTICLE:
        container_by_role = {}
        for role in page.roles:
            container_by_role[role] = (
                role if role.tag in CONTAINER_TAGS else container_by_role[role.parent]
            )
        content_containers = {
            container_by_role[block.role] for block in content_blocks or blocks
        }
        content_blocks = [
            block
            for block in blocks
            if container_by_role[block.role] in content_containers
        ]

    main_roles = _with_descendants(
        page, [_find_main_slot(page, content_blocks, main_path, layout_path)]
    )
    return " ".join(block.text for block in content_blocks if block.role in main_roles)


def _find_main_slot(
    page: Page, blocks: list[Block], main_path: Set[int], layout_path: Set[int]
) -> Role:
    """Descend the template's main path, then continue to where the layout or page has most text.

    The traversal never separates text from its headline, from sibling paragraphs, or from sibling
    containers of the same class.
    """
    weights = _role_weights(page, blocks)
    headline_weights = _headline_weights(page, blocks)
    role = page.roles[0]
    while role.mark is not MarkupHint.ARTICLE:
        containers = [
            child
            for child in role.children.values()
            if child.tag in LAYOUT_TAGS and weights[child]
        ]
        if not containers:
            break
        path_priority = {
            child: (child.token in main_path, child.token in layout_path)
            for child in containers
        }
        best = max(
            containers,
            key=lambda child: (
                path_priority[child],
                weights[child] - headline_weights[child],
            ),
        )
        has_own_text = sum(weights[child] for child in containers) < weights[role]
        is_dominant = (
            best.token in layout_path
            or weights[best] > DOMINANT_TEXT_RATIO * weights[role]
        )
        is_likely_main = headline_weights[best] or is_dominant
        has_matching_sibling = (
            sum(child.signature == best.signature != best.tag for child in containers)
            > 1
        )
        if has_matching_sibling or (
            headline_weights[role] and not headline_weights[best]
        ):
            break
        if best.token not in main_path and (
            has_own_text or not is_likely_main or not best.children
        ):
            break
        role = best
    return role
