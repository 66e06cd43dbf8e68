"""Book summary and plain-text jobs: vocabularies, encodings, taggers and word vectors."""
