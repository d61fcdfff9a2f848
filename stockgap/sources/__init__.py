"""Sources: input tables, the price list landing zone and its workbooks."""
