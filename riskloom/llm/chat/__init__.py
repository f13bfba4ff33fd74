"""Chat formatting: select the best paths through reply trees and render each as a single text with a loss mask."""

from riskloom.llm.chat.reply_trees import best_paths, chain_turns
from riskloom.llm.chat.template import ChatTemplate, format_conversations

__all__ = ["ChatTemplate", "best_paths", "chain_turns", "format_conversations"]
