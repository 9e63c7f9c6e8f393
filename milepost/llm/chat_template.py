"""Chat turn formatting for training text, with escaping to prevent delimiter injection."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `opening`, role, `separator`, text, `closing` and a newline.

    Within a role or text, the `escape` character and the three delimiters are each encoded as
    `escape` plus a digit, so every delimiter in the output is structural and escaping is reversible.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        delimiters = self._controls[1:]
        has_overlap = any(
            right.startswith(left[offset:]) or left[offset:].startswith(right)
            for (i, left), (j, right) in product(enumerate(delimiters), repeat=2)
            for offset in range(i == j, max(len(left), 1))
        )
        reserved = f"{self.escape}0123"
        if (
            has_overlap
            or len(self.escape) != 1
            or len(set(reserved) - set("".join(delimiters))) < len(reserved)
        ):
            raise ValueError(
                "marks must not overlap, nor hold the escape character or 0 to 3"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.escape, self.opening, self.separator, self.closing

    @property
    def footer(self) -> str:
        """The closing delimiter and newline that follow a turn's text."""
        return f"{self.closing}\n"

    def header(self, role: Column) -> Column:
        """Return the opening delimiter, escaped role and separator that precede a turn's text."""
        return concat(lit(self.opening), self.escaped(role), lit(self.separator))

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in `text`, treating null as empty."""
        text = coalesce(text, lit(""))
        for digit, control in enumerate(self._controls):
            text = replace(text, lit(control), lit(f"{self.escape}{digit}"))
        return text

    def unescape(self, text: str) -> str:
        """Restore the original value of an escaped role or text."""
        for digit, control in reversed(list(enumerate(self._controls))):
            text = text.replace(f"{self.escape}{digit}", control)
        return text

    def parse(self, conversation: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        pattern = "(.*?)".join(
            map(re.escape, (self.opening, self.separator, self.footer))
        )
        turns = re.findall(pattern, conversation, re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]
