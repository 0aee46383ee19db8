"""Conversation structure repair using minimum-cost edits.

A valid conversation is either empty or an optional system turn followed by user/assistant turn
pairs, with no blank or duplicate turns.

* :mod:`.parts` sorts the turns, detects violations and splits long conversations into parts.
* :mod:`.agenda` finds the minimum-cost edits by solving a lightest derivation problem.
* :mod:`.repair` runs that search on the parts, applies the edits and reports on them.
"""

from mortise.llm.conversations.repair import repair_conversations, repair_report

__all__ = ["repair_conversations", "repair_report"]
