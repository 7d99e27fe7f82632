"""Models trained on the fleet's history: install outcomes, recommendations, profiles and error templates."""
