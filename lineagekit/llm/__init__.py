"""Operators that turn raw web documents, pages, chats and vectors into training data."""
