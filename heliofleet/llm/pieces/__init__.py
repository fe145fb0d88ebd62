"""SentencePiece encoding and decoding using batched Viterbi search. See :mod:`.coding` for the Spark operators."""
