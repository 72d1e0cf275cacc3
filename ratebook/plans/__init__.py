"""Jobs of the rate and billing model, each a lazy DataFrame plan over ``Sources``."""
