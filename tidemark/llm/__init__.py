"""Operators that prepare text corpora and embeddings for model training."""

from tidemark.llm.benchmark_leaks import leaked_benchmark_items, without_benchmark_items
from tidemark.llm.filter_audit import filter_interaction_audit
from tidemark.llm.html import page_texts
from tidemark.llm.languages import document_languages
from tidemark.llm.licenses import document_licenses
from tidemark.llm.merkle import dataset_manifest
from tidemark.llm.near_duplicates import near_duplicate_documents, one_of_each_class
from tidemark.llm.near_vectors import near_duplicate_embeddings
from tidemark.llm.nearest import nearest_embeddings
from tidemark.llm.passages import deduplicated_passages, passages_kept_once
from tidemark.llm.pieces import as_pieces, document_pieces
from tidemark.llm.token_shards import training_order
from tidemark.llm.toxicity import document_toxicity, without_toxic_documents

__all__ = [
    "as_pieces",
    "dataset_manifest",
    "deduplicated_passages",
    "document_languages",
    "document_licenses",
    "document_pieces",
    "document_toxicity",
    "filter_interaction_audit",
    "leaked_benchmark_items",
    "near_duplicate_documents",
    "near_duplicate_embeddings",
    "nearest_embeddings",
    "one_of_each_class",
    "page_texts",
    "passages_kept_once",
    "training_order",
    "without_benchmark_items",
    "without_toxic_documents",
]
