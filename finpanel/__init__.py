"""finpanel: ticker x period panels of company ratios (ROE, PBR, PER, ROA,
EPS), built and maintained as Spark DataFrame jobs over landed tables."""
