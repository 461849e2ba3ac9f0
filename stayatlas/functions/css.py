"""CSS selector matching for tag, class, id, attribute equality, descendant, ``+`` and ``,``."""

import re

from stayatlas.functions.dom import Element

# A selector is a list of alternatives, each a list of steps: (operation, name, value).
Step = tuple[str, str, str]

_NAME = r"(?:--|-?[^\W\d])[\w-]*"
_STEP = re.compile(
    rf"""\s*([+,])\s*|(\s+)|([.#]?)({_NAME})"""
    rf"""|\[\s*({_NAME})\s*=\s*(?:"([^"\\]*)"|'([^'\\]*)'|({_NAME}))\s*\]|(.)"""
)
_CLASS = re.compile(r"[^ \t\n\f\r]+")
_WELL_FORMED = re.compile(r"[t.=][.=]*(?:[ +,][t.=][.=]*)*")


def compile_selector(css: str) -> list[list[Step]]:
    """Compile a selector into steps. Unsupported syntax yields ``[]``, which matches nothing."""
    alternatives, op_codes = [[]], ""
    for separator, space, prefix, name, attribute, *values, invalid in _STEP.findall(
        css.strip()
    ):
        if attribute or prefix == "#":
            step = ("=", attribute.lower() or "id", "".join(values) or name)
        elif name:
            step = (".", "class", name) if prefix else ("t", "", name.lower())
        else:
            step = ("?" if invalid else " " if space else separator, "", "")
        op_codes += step[0]
        if separator == ",":
            alternatives.append([])
        else:
            alternatives[-1].append(step)
    return alternatives if _WELL_FORMED.fullmatch(op_codes) else []


def select(page: list[Element], selector: list[list[Step]]) -> list[Element]:
    """Return the distinct elements that match any alternative, in document order."""
    indexes = set()
    for steps in selector:
        matches = page
        for step in steps:
            matches = _follow(page, matches, *step)
        indexes.update(elem.index for elem in matches)
    return [page[index] for index in sorted(indexes)]


def _follow(page, matches, operation: str, name: str, value: str) -> list[Element]:
    if operation == "t":
        return [elem for elem in matches if elem.tag == value]
    if operation == "+":
        candidates = (elem for elem in matches if elem.stop < len(page))
        return [
            page[elem.stop]
            for elem in candidates
            if page[elem.stop].parent == elem.parent
        ]
    if operation == " ":
        descendants, max_stop = [], 0
        for element in sorted(matches, key=lambda elem: elem.index):
            descendants += page[max(element.index + 1, max_stop) : element.stop]
            max_stop = max(max_stop, element.stop)
        return descendants
    # Decoding attributes is expensive; prefiltering on the raw source rules out most elements.
    candidates = [
        elem for elem in matches if value in elem.source or "&" in elem.source
    ]
    if operation == "=":
        return [elem for elem in candidates if elem.attributes().get(name) == value]
    return [
        elem
        for elem in candidates
        if value in _CLASS.findall(elem.attributes().get(name, ""))
    ]
