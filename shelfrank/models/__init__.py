"""Recommender models. Each implements ``recommend(users, seen, k, depth)``, which returns flattened ranked lists."""
