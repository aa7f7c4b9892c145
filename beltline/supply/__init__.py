"""Supply-chain analysis of recipes, deposits and the research tree."""
