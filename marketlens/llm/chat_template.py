r"""Chat template that formats a conversation as text, with escaping to prevent marker injection.

::

    [SYS]Be brief.[/SYS][INST]Hello[/INST][ANSWER]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

In message text and role names, backslashes are doubled and markers are escaped with a backslash
after their first character, as in ``<\/s>``. Every marker in the output is therefore a delimiter.
"""

import re

# Opening and closing markers for each role's turn.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE_START = "[ROLE]"
ROLE_TEXT = "[TEXT]"
ROLE_END = "[/ROLE]"
MARKERS = (*sum(ROLE_MARKERS.values(), ()), ROLE_START, ROLE_TEXT, ROLE_END)

MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape_markers(text: str) -> str:
    escaped = text.replace("\\", "\\\\")
    return MARKER_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped)


def unescape(text: str) -> str:
    return ESCAPE_SEQUENCE_PATTERN.sub(r"\1", text)


def turn_pieces(role: str, text: str) -> list[str]:
    """Format a turn as a list with markers at even indices and escaped text at odd indices."""
    if role in ROLE_MARKERS:
        opening, closing = ROLE_MARKERS[role]
        return [opening, escape_markers(text), closing]
    return [ROLE_START, escape_markers(role), ROLE_TEXT, escape_markers(text), ROLE_END]


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into the role and unescaped text of each turn."""
    role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    pieces = MARKER_PATTERN.split(formatted)
    turns = []
    for before, marker, after in zip(
        pieces[::2], pieces[1::2], pieces[2::2], strict=False
    ):
        if marker in role_by_marker:
            turns.append((role_by_marker[marker], unescape(after)))
        elif marker == ROLE_TEXT:
            turns.append((unescape(before), unescape(after)))
    return turns
