"""Text operators for preparing large training corpora, each a DataFrame in and a DataFrame out."""
