"""Jobs that turn a corpus of documents and web pages into language-model training data."""
