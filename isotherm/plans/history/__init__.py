"""Plans to build, revise, report on and serve the yearly temperature history."""
