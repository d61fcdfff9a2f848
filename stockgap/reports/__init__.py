"""Reports for buyers and planners, built on the mart, its positions, stock and prices."""
