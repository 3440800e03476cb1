SELECT dateID, saleDate FROM dw_dates WHERE month(saleDate) = 2
