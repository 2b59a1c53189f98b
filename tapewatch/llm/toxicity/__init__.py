"""Toxicity scoring with a weighted finite-state clause grammar.

`lexicon` maps words to symbols, the transducers in `grammar` map each clause's symbols to
patterns, `scoring` computes a document score from the weighted patterns, and `training` and
`weights` fit the model to labelled documents.
"""
