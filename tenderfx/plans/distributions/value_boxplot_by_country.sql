WITH plotted AS ${kept_furniture}
SELECT * FROM ${box_plots}
