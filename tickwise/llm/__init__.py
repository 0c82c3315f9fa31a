"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. Nothing else in the
package imports this subpackage.
"""
