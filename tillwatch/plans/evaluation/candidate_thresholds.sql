SELECT hundredths / 100 AS threshold FROM range(20, 71, 5) AS steps(hundredths)
